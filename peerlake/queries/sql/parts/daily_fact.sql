-- The daily fact of all landed rows, without last_updated.
WITH all_orders AS ({{orders trade_landing}}),
counted AS (
    SELECT *, count(*) OVER market_day AS total_orders,
        count(*) FILTER (order_status = 'CANCELLED') OVER market_day AS canceled_orders,
        unit_price::DECIMAL(28, 2) * amount AS paid
    FROM ({{keyed_orders all_orders}})
    WINDOW market_day AS (PARTITION BY trade_date, asset, fiat)
)
SELECT date_key, asset_key, fiat_key, trade_date, asset, fiat,
    sum(if(trade_type = 'BUY', amount, 0)) AS buy_volume,
    sum(if(trade_type = 'SELL', amount, 0)) AS sell_volume,
    sum(if(trade_type = 'BUY', total_price, 0)) AS buy_total_vnd,
    sum(if(trade_type = 'SELL', total_price, 0)) AS sell_total_vnd,
    sum(net_volume) AS daily_net_volume,
    sell_total_vnd - buy_total_vnd AS daily_net_vnd,
    sum(commission) AS total_commission,
    avg(commission) AS avg_commission,
    round(sum(if(trade_type = 'BUY', paid, 0)) * 1000000 / nullif(buy_volume, 0)) / 1e6
        AS avg_unit_buy_price,
    round(sum(if(trade_type = 'SELL', paid, 0)) * 1000000 / nullif(sell_volume, 0)) / 1e6
        AS avg_unit_sell_price,
    avg_unit_sell_price - avg_unit_buy_price AS price_spread,
    count(*) AS completed_orders, total_orders, canceled_orders,
    completed_orders / total_orders * 100 AS completed_rate,
    canceled_orders / total_orders * 100 AS cancel_rate,
    year, month, day
FROM counted
WHERE order_status = 'COMPLETED'
GROUP BY date_key, asset_key, fiat_key, trade_date, asset, fiat,
    total_orders, canceled_orders, year, month, day

SELECT DISTINCT ON (asset, fiat, trade_date) asset, fiat, trade_date,
    count(*) OVER week AS window_orders,
    sum(value) FILTER (trade_type = 'BUY') OVER week
        / sum(amount) FILTER (trade_type = 'BUY') OVER week AS buy_price,
    sum(value) FILTER (trade_type = 'SELL') OVER week
        / sum(amount) FILTER (trade_type = 'SELL') OVER week AS sell_price,
    sell_price / buy_price AS sell_buy_ratio
FROM ({{priced_trades}})
WHERE trade_type IN ('BUY', 'SELL')
WINDOW week AS (PARTITION BY asset, fiat ORDER BY trade_date RANGE INTERVAL 6 DAY PRECEDING)

-- Each sale with the purchases that supply it, first in, first out.
WITH lined_up AS (
    SELECT *, sum(amount) OVER (
            PARTITION BY asset, fiat, trade_type ORDER BY create_time, order_number
        ) AS last_coin,
        last_coin - amount AS first_coin
    FROM ({{priced_trades}})
),
parts AS (
    SELECT sale.order_number, lot.unit_price AS lot_price,
        least(sale.last_coin, lot.last_coin) - greatest(sale.first_coin, lot.first_coin) AS coins
    FROM lined_up sale JOIN lined_up lot USING (asset, fiat)
    WHERE sale.trade_type = 'SELL' AND lot.trade_type = 'BUY'
        AND lot.first_coin < sale.last_coin AND sale.first_coin < lot.last_coin
)
SELECT order_number, asset, fiat, amount, coalesce(sum(coins), 0) AS matched_amount,
    count(coins) AS lots, coalesce(sum(coins::DOUBLE * lot_price), 0) AS cost,
    matched_amount::DOUBLE * unit_price AS proceeds
FROM lined_up LEFT JOIN parts USING (order_number)
WHERE trade_type = 'SELL'
GROUP BY order_number, asset, fiat, amount, unit_price

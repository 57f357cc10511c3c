WITH compared AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY asset, fiat, trade_date)
        AS median_price
    FROM ({{priced_trades}})
)
SELECT order_number, asset, fiat, trade_date, amount, unit_price, total_price, median_price,
    CASE
        WHEN abs(total_price / value - 1) > 0.01 + 1e-13 THEN 'total_mismatch'
        WHEN unit_price > 2 * median_price OR median_price > 2 * unit_price THEN 'off_market'
    END AS finding
FROM compared
WHERE finding IS NOT NULL

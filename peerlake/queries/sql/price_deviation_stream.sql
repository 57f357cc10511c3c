WITH baselines AS (
    SELECT asset, fiat, trade_date AS baseline_date, sum(value) / sum(amount) AS baseline_price
    FROM ({{priced_trades}})
    GROUP BY ALL
),
offers AS (
    SELECT order_number, lower(asset) AS asset, lower(fiat) AS fiat,
        {{decimal unit_price 38,8}} AS unit_price, {{local_date ts_ms}} AS created_on
    FROM ({{creations}})
)
SELECT order_number, asset, fiat, unit_price, baseline_date, baseline_price,
    unit_price / baseline_price AS price_ratio
FROM offers JOIN baselines USING (asset, fiat)
WHERE baseline_date < created_on
QUALIFY baseline_date = max(baseline_date) OVER (PARTITION BY order_number)
    AND abs(price_ratio - 1) > 0.05 + 1e-13

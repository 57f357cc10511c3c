WITH first_rows AS (FROM trade_landing WHERE batch_id < '2025-01-01'),
loads AS (
    SELECT 1 AS load_no, asset, fiat FROM ({{orders first_rows}})
    UNION ALL SELECT 2, asset, fiat FROM ({{earlier_orders}})
    UNION ALL SELECT 3, asset, fiat FROM ({{orders trade_landing}})
)
SELECT dimension, code,
    row_number() OVER (PARTITION BY dimension ORDER BY min(load_no), code)::INT AS surrogate_key,
    min(load_no) AS first_load
FROM (UNPIVOT loads ON asset, fiat INTO NAME dimension VALUE code)
GROUP BY dimension, code

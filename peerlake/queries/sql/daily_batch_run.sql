-- The run's number is appended to batch_id, so that within a batch it breaks ties.
WITH landed AS (
    FROM trade_landing
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_id) REPLACE (printf('%s/%020d', batch_id, run_id) AS batch_id)
    FROM ({{ingested}})
),
all_orders AS ({{orders landed}})
SELECT order_number, trade_date AS full_date, asset AS asset_code, fiat AS fiat_code, status_code,
    trade_type, amount, total_price, net_volume, row_hash
FROM ({{keyed_orders all_orders}})

WITH for_bronze AS (FROM trade_landing WHERE batch_id >= '2024-12-08'),
for_silver AS (FROM trade_landing WHERE batch_id < '2025-02-15'),
rebuilt AS ({{orders for_bronze}}),
silver AS ({{orders for_silver}}),
gold AS ({{earlier_orders}}),
stored AS (
    SELECT 'silver' AS layer, order_status AS status, * FROM silver
    UNION ALL BY NAME
    SELECT 'gold' AS layer, status_code AS status, * FROM ({{keyed_orders gold}})
),
expected AS (
    SELECT 'silver' AS layer, order_status AS status, * FROM rebuilt
    UNION ALL BY NAME
    SELECT 'gold' AS layer, status_code AS status, * FROM ({{keyed_orders silver}})
)
SELECT layer, order_number,
    CASE WHEN s.batch_id IS NULL THEN 'missing' WHEN e.batch_id IS NULL THEN 'extra' ELSE 'differs'
    END AS finding,
    s.trade_date AS stored_date, e.trade_date AS expected_date,
    s.amount AS stored_amount, e.amount AS expected_amount
FROM stored s FULL JOIN expected e USING (layer, order_number)
WHERE s.batch_id IS NULL OR e.batch_id IS NULL OR s.status IS DISTINCT FROM e.status
    OR s.trade_date IS DISTINCT FROM e.trade_date OR s.amount IS DISTINCT FROM e.amount
    OR s.total_price IS DISTINCT FROM e.total_price OR s.commission IS DISTINCT FROM e.commission

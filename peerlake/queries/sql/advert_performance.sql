WITH trades AS (
    SELECT * REPLACE (lower(asset) AS asset), nullif(counter_part_nick_name, '') AS trader,
        count(*) OVER (PARTITION BY adv_no, lower(asset), advertisement_role, trader) AS visits
    FROM trade_ledger
    WHERE adv_no IS NOT NULL
)
SELECT adv_no, asset, advertisement_role, count(*) AS total_orders,
    count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
    completed_orders / total_orders * 100 AS completed_rate,
    coalesce(sum(amount) FILTER (order_status = 'COMPLETED'), 0) AS volume,
    coalesce(sum(commission) FILTER (order_status = 'COMPLETED'), 0) AS total_commission,
    count(DISTINCT trader) AS counterparties,
    count(DISTINCT trader) FILTER (visits > 1) AS repeat_counterparties,
    min(create_time) AS first_ms, max(create_time) AS last_ms
FROM trades
GROUP BY adv_no, asset, advertisement_role

WITH landed AS (SELECT DISTINCT * FROM trade_landing),
effects AS (
    SELECT batch_id,
        max(status_priority) OVER (
            PARTITION BY order_number ORDER BY batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS best_before,
        CASE
            WHEN order_number IS NULL THEN 'keyless'
            WHEN best_before IS NULL THEN 'inserted'
            WHEN status_priority > best_before THEN 'updated'
            WHEN status_priority = best_before THEN 'kept_equal'
            ELSE 'kept_lower'
        END AS effect
    FROM ({{ranked landed}})
)
SELECT batch_id,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'kept_equal') AS kept_equal,
    count(*) FILTER (effect = 'kept_lower') AS kept_lower,
    count(*) FILTER (effect = 'keyless') AS keyless,
    sum(inserted) OVER (ORDER BY batch_id)::BIGINT AS table_rows
FROM effects
GROUP BY batch_id

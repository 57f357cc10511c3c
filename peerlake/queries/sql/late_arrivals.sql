WITH landed AS (
    SELECT *, (strptime(batch_id, '%Y-%m-%dT%H-%M-%S') + INTERVAL 7 HOUR)::DATE AS batch_date
    FROM ({{dated trade_landing}})
    WHERE order_number IS NOT NULL AND create_time IS NOT NULL
),
lags AS (
    SELECT first(trade_date ORDER BY batch_id) AS first_date,
        min(batch_date) - first_date AS landing_lag,
        min(batch_date) FILTER (order_status = 'COMPLETED') - first_date AS completion_lag
    FROM landed
    GROUP BY order_number
)
SELECT first_date AS trade_date, count(*) AS order_count,
    count(*) FILTER (landing_lag > 1) AS landed_late, max(landing_lag)::INT AS max_lag_days,
    count(*) FILTER (completion_lag > 1) AS completed_late
FROM lags
GROUP BY first_date

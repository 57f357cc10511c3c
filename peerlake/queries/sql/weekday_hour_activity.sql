WITH cells AS (
    SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS hour_of_day FROM range(168) t (n)
),
trades AS (SELECT order_status, {{local_time create_time}} AS created FROM trade_ledger)
SELECT day_of_week, hour_of_day, day_of_week IN (1, 7) AS is_weekend,
    count(created) AS total_orders,
    count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
    count(*) FILTER (order_status = 'CANCELLED') AS canceled_orders,
    completed_orders / nullif(total_orders, 0) * 100 AS completed_rate
FROM cells LEFT JOIN trades ON dayofweek(created) + 1 = day_of_week AND hour(created) = hour_of_day
GROUP BY day_of_week, hour_of_day

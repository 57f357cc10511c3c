SELECT order_number, min(ts_ms) FILTER (op = 'c') AS created_ms,
    min(ts_ms) FILTER (order_status = 'COMPLETED') AS completed_ms,
    completed_ms - created_ms AS duration_ms
FROM ({{trade_events}})
WHERE op IS DISTINCT FROM 'd'
GROUP BY order_number
HAVING duration_ms >= 0

SELECT order_status, count(*) AS row_count, count(DISTINCT order_number) AS order_count,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM trade_landing ANTI JOIN ({{statuses}}) ON order_status = status_code
GROUP BY order_status

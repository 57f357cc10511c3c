SELECT order_number, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    count(DISTINCT order_status) AS statuses
FROM trade_landing
GROUP BY order_number
HAVING row_count > 1

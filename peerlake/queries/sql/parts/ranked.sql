-- The rows of $1 with their status_priority.
SELECT trade.*, coalesce(priority, 0) AS status_priority
FROM $1 trade LEFT JOIN ({{statuses}}) ON order_status = status_code

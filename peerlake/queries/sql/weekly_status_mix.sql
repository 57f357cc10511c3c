SELECT date_trunc('week', trade_date)::DATE AS week_start, status_category, count(*) AS order_count,
    order_count / sum(order_count) OVER (PARTITION BY week_start) AS week_share
FROM ({{orders trade_landing}}) LEFT JOIN ({{statuses}}) ON order_status = status_code
WHERE trade_date IS NOT NULL
GROUP BY week_start, status_category

SELECT status_key, status_code, status_name, status_category, status_key <= 3 AS is_final_state,
    priority, count(order_number) AS order_count
FROM ({{statuses}}) LEFT JOIN ({{orders trade_landing}}) ON order_status = status_code
GROUP BY ALL

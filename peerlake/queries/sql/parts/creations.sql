-- Each order's first create event that has a time.
FROM ({{trade_events}})
WHERE op = 'c' AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY message_id) = 1

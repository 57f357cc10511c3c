SELECT message_id,
    CASE
        WHEN payload IS NULL THEN 'tombstone'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN NOT has_trade THEN 'no_row'
        ELSE 'no_key'
    END AS reason,
    message_key, payload
FROM ({{trade_messages}})
WHERE order_number IS NULL

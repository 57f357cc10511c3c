-- Each order's last event in the database log, unless that is a delete.
FROM ({{trade_events}})
QUALIFY op IS DISTINCT FROM 'd' AND row_number() OVER (
    PARTITION BY order_number ORDER BY lsn DESC NULLS LAST, message_id DESC
) = 1

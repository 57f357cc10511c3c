WITH alerts AS (
    SELECT message_id, {{trade_alert}} AS message, 0 AS attempts
    FROM ({{trade_messages}})
    WHERE has_trade
),
failed AS (FROM ({{delivery_pass alerts}}) WHERE NOT delivered)
SELECT message_id, failed.status_code AS earlier_status_code, again.delivered, again.attempts,
    again.status_code, again.message
FROM failed JOIN ({{delivery_pass failed}}) again USING (message_id)

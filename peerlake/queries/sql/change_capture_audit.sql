WITH last_events AS (
    FROM ({{trade_events}})
    WHERE ts_ms < epoch_ms(TIMESTAMP '2025-02-20')
    QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY ts_ms DESC, lsn DESC NULLS LAST, message_id DESC
    ) = 1
)
SELECT coalesce(topic.order_number, dump.order_number) AS order_number,
    CASE
        WHEN message_id IS NULL THEN 'not_captured'
        WHEN op = 'd' THEN if(dump.order_number IS NULL, 'agrees', 'lost_insert')
        WHEN dump.order_number IS NULL THEN 'lost_delete'
        WHEN topic.order_status IS DISTINCT FROM dump.order_status THEN 'lost_update'
        ELSE 'agrees'
    END AS finding,
    message_id, topic.order_status AS topic_status, dump.order_status AS ledger_status
FROM last_events topic FULL JOIN trade_ledger dump ON topic.order_number = dump.order_number
WHERE message_id IS NOT NULL OR dump.create_time >= epoch_ms(TIMESTAMP '2025-02-01')

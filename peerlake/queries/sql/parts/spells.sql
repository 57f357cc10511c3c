-- Each order's unbroken stays in a status, with the status that followed.
WITH timed AS (
    SELECT order_number, ts_ms, lsn, message_id, if(op = 'd', 'DELETED', order_status) AS status
    FROM ({{trade_events}})
    WHERE ts_ms IS NOT NULL AND status IS NOT NULL
),
starts AS (
    FROM timed
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY order_number ORDER BY ts_ms, lsn NULLS FIRST, message_id
    )
)
SELECT order_number, row_number() OVER history::INT AS spell_no, status AS order_status,
    ts_ms AS valid_from_ms, lead(ts_ms) OVER history AS valid_to_ms,
    lead(status) OVER history AS next_status
FROM starts
WINDOW history AS (PARTITION BY order_number ORDER BY ts_ms, lsn NULLS FIRST, message_id)

SELECT order_number, order_status, ts_ms AS last_change_ms, max(ts_ms) OVER () - ts_ms AS idle_ms
FROM ({{trade_events}})
WHERE ts_ms IS NOT NULL
QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY ts_ms DESC, lsn DESC NULLS LAST, message_id DESC
    ) = 1
    AND op IS DISTINCT FROM 'd'
    AND coalesce(order_status, '') NOT IN ('COMPLETED', 'CANCELLED', 'CANCELLED_BY_SYSTEM')
    AND idle_ms > 24 * 3600 * 1000

WITH kept AS (
    SELECT * REPLACE ({{silver_values}}) FROM ({{trade_events}}) WHERE op IS DISTINCT FROM 'd'
)
SELECT order_number, message_id, order_status, status_priority, trade_type, asset, fiat,
    amount, total_price, unit_price, commission, {{local_date create_time}} AS trade_date
FROM ({{ranked kept}})
QUALIFY row_number() OVER (
    PARTITION BY order_number ORDER BY status_priority DESC, lsn NULLS FIRST, message_id
) = 1

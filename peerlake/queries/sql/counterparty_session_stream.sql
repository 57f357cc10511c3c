WITH pauses AS (
    SELECT counter_part_nick_name, ts_ms, trade_type,
        ts_ms - lag(ts_ms) OVER (PARTITION BY counter_part_nick_name ORDER BY ts_ms) AS pause_ms
    FROM ({{creations}})
    WHERE counter_part_nick_name <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 30 * 60 * 1000)
        OVER (PARTITION BY counter_part_nick_name ORDER BY ts_ms) AS session_no
    FROM pauses
)
SELECT counter_part_nick_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
    count(*) AS order_count,
    count(*) FILTER (trade_type = 'BUY') AS buy_orders,
    count(*) FILTER (trade_type = 'SELL') AS sell_orders
FROM numbered
GROUP BY counter_part_nick_name, session_no

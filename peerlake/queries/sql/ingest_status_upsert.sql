WITH steps AS ({{upsert_steps}}),
ends AS (
    SELECT order_number, last(order_status ORDER BY step) AS order_status,
        count(*) FILTER (outcome = 'updated') AS status_changes
    FROM steps
    GROUP BY order_number
)
SELECT {{trade_columns}}, outcome AS origin, status_changes
FROM (SELECT * EXCLUDE (order_status) FROM steps WHERE step = 1) JOIN ends USING (order_number)

WITH steps AS ({{upsert_steps}}),
changes AS (
    SELECT run_id, order_number, if(outcome = 'inserted', 'c', 'u') AS op, old_status, order_status
    FROM steps
    WHERE outcome IN ('inserted', 'updated')
),
stored AS (SELECT * EXCLUDE (run_id, old_status, order_status) FROM steps WHERE step = 1)
SELECT changes.*, {{trade_alert}} AS message FROM changes JOIN stored USING (order_number)

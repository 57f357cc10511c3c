WITH landed AS (
    SELECT *, 1 + (batch_id >= '2025-02-28')::INT + (batch_id >= '2025-03-01')::INT AS landed_in
    FROM ({{ranked trade_landing}})
),
runs (run_no) AS (VALUES (1), (2), (3)),
states AS (
    SELECT run_no, max(status_priority) AS reached,
        max(status_priority) FILTER (landed_in < run_no) AS earlier
    FROM runs JOIN landed ON landed_in <= run_no
    WHERE order_number IS NOT NULL
    GROUP BY run_no, order_number
)
SELECT run_no,
    (SELECT count(*) FROM landed WHERE landed_in = run_no) AS landed_rows,
    count(reached) - count(earlier) AS inserted,
    count(*) FILTER (reached > earlier) AS updated,
    0::BIGINT AS landing_left,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM landed) WHERE landed_in <= run_no) AS bronze_rows,
    count(reached) AS silver_rows,
    count(reached) AS fact_rows,
    count(*) FILTER (reached = 8) AS completed_orders
FROM runs LEFT JOIN states USING (run_no)
GROUP BY run_no

WITH layers AS (
    SELECT trade_date, count(*) AS landing_rows, count(DISTINCT landed) AS bronze_rows
    FROM ({{dated trade_landing}}) landed GROUP BY trade_date
    UNION ALL BY NAME
    SELECT trade_date, 1 AS silver_rows, 1 AS fact_rows FROM ({{orders trade_landing}})
    UNION ALL BY NAME
    SELECT trade_date, 1 AS daily_rows, total_orders AS daily_orders FROM ({{daily_fact}})
)
SELECT trade_date, coalesce(sum(COLUMNS(* EXCLUDE (trade_date))), 0)::BIGINT AS "\0"
FROM layers
GROUP BY trade_date

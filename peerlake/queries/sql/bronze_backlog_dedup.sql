WITH survivors AS (
    SELECT * EXCLUDE (status_priority), count(*) OVER (PARTITION BY order_number) AS landing_rows
    FROM ({{ranked trade_landing}})
    QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY status_priority DESC, batch_id
    ) = 1
)
SELECT * EXCLUDE (landing_rows), landing_rows FROM ({{dated survivors}})

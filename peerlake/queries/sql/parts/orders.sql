-- The silver orders of the landed rows $1, each with the batch_id it came from.
WITH best AS (
    FROM ({{ranked $1}})
    WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY status_priority DESC, batch_id
    ) = 1
)
SELECT * EXCLUDE (create_time), {{local_time create_time}} AS trade_time,
    total_price AS total_vnd, {{net_volume}} AS net_volume
FROM (SELECT * REPLACE ({{silver_values}}) FROM ({{dated best}}))

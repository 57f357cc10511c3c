WITH trades AS (
    SELECT {{trade_columns}}
    FROM ({{page_records}})
    WHERE {{local_date create_time}} BETWEEN DATE '2025-01-29' AND DATE '2025-02-28'
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(order_number, '') ORDER BY run_id DESC, page_no DESC, record_no DESC
    ) = 1
)
SELECT unnest(['json', 'parquet']) AS file_format, * FROM trades
UNION ALL BY NAME
SELECT 'csv' AS file_format, create_time, nullif(COLUMNS(* EXCLUDE (create_time)), '') AS "\0"
FROM trades

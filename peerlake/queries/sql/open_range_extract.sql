WITH moment AS (SELECT epoch_ms(TIMESTAMP '2025-02-24 17:00:00') AS moment_ms)
SELECT range_name, {{trade_columns}}
FROM ({{page_records}}), moment, (VALUES ('since'), ('until'), ('all')) ranges (range_name)
WHERE CASE range_name
    WHEN 'since' THEN create_time >= moment_ms
    WHEN 'until' THEN create_time <= moment_ms
    ELSE create_time IS NOT NULL
END
QUALIFY row_number() OVER (
    PARTITION BY range_name, order_number ORDER BY run_id DESC, page_no DESC, record_no DESC
) = 1

-- Per run and order, the last record that lies in the run's range.
SELECT run_id, started_at, {{trade_columns}}
FROM ({{page_records}}) JOIN ({{run_ranges}}) USING (run_id)
WHERE create_time BETWEEN start_ms AND end_ms
QUALIFY row_number() OVER (
    PARTITION BY run_id, order_number ORDER BY page_no DESC, record_no DESC
) = 1

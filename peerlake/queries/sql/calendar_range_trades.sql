WITH ranges (range_mode, first_time, last_time) AS (VALUES
    ('latest', '2025-02-19', '2025-02-19 23:59:59.999'),
    ('latest_week', '2025-02-17', '2025-02-19 10:00:00'),
    ('latest_month', '2025-02-01', '2025-02-19 10:00:00'),
    ('yesterday', '2025-02-18', '2025-02-18 23:59:59.999'),
    ('prev_week', '2025-02-10', '2025-02-16 23:59:59.999'),
    ('prev_month', '2025-01-01', '2025-01-31 23:59:59.999'),
    ('custom', '2024-12-15', '2025-01-14 23:59:59.999')
)
SELECT range_mode, order_number, create_time, trade_type, asset, amount, order_status
FROM trade_ledger JOIN ranges ON make_timestamp_ms(create_time) + INTERVAL 7 HOUR
    BETWEEN first_time::TIMESTAMP AND last_time::TIMESTAMP

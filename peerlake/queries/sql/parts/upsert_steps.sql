-- Per order, its ledger row if any and then its accepted fetched trades, each with its outcome.
WITH fetched AS ({{fetched_trades}})
SELECT *, row_number() OVER applied AS step, lag(order_status) OVER applied AS old_status,
    CASE
        WHEN run_id IS NULL THEN 'ledger'
        WHEN step = 1 THEN 'inserted'
        WHEN order_status IS DISTINCT FROM old_status THEN 'updated'
        ELSE 'skipped'
    END AS outcome
FROM (FROM trade_ledger UNION ALL BY NAME FROM ({{accepted fetched ''}}))
WINDOW applied AS (PARTITION BY order_number ORDER BY started_at NULLS FIRST, run_id)

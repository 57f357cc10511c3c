SELECT coalesce(lake.order_number, ledger.order_number) AS order_number,
    CASE
        WHEN ledger.order_number IS NULL THEN 'only_lake'
        WHEN lake.order_number IS NULL THEN 'only_ledger'
        WHEN lake.order_status IS DISTINCT FROM ledger.order_status THEN 'status_differs'
        WHEN lake.amount IS DISTINCT FROM ledger.amount THEN 'amount_differs'
    END AS finding,
    lake.order_status AS lake_status, ledger.order_status AS ledger_status,
    lake.amount AS lake_amount, ledger.amount AS ledger_amount
FROM ({{orders trade_landing}}) lake
FULL JOIN trade_ledger ledger ON lake.order_number = ledger.order_number
WHERE finding IS NOT NULL

SELECT *, strftime({{local_date create_time}}, '%Y-%m') AS trade_month
FROM trade_ledger
WHERE order_status = 'COMPLETED'

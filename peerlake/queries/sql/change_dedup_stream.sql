SELECT DISTINCT order_number, lsn, op, ts_ms, order_status FROM ({{trade_events}})

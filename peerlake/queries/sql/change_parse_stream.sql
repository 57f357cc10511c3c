SELECT message_id, coalesce(op, 'unknown') AS op, lsn, ts_ms, {{trade_columns}}
FROM (SELECT * REPLACE ({{ledger_values}}) FROM ({{trade_events}}))

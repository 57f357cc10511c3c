FROM trade_ledger ANTI JOIN ({{trade_events}}) USING (order_number)
UNION ALL BY NAME
SELECT {{trade_columns}}, message_id
FROM (SELECT * REPLACE ({{ledger_values}}) FROM ({{live_events}}))

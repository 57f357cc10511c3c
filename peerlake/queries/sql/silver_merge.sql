WITH later_rows AS (FROM trade_landing WHERE batch_id >= '2025-02-01')
SELECT {{silver_columns}}, action FROM ({{merged_orders later_rows}})

-- The silver orders of the batches before the cutover.
WITH earlier_rows AS (FROM trade_landing WHERE batch_id < '2025-02-01')
FROM ({{orders earlier_rows}})

WITH later_rows AS (FROM trade_landing WHERE batch_id >= '2025-02-01'),
changed AS (FROM ({{merged_orders later_rows}}) WHERE action IN ('inserted', 'updated')),
touched AS (
    SELECT trade_date FROM changed
    UNION SELECT trade_date FROM ({{earlier_orders}}) SEMI JOIN changed USING (order_number)
)
SELECT trade_date, asset, fiat, buy_volume, sell_volume, daily_net_vnd,
    completed_orders, total_orders, canceled_orders,
    EXISTS (FROM touched WHERE touched.trade_date IS NOT DISTINCT FROM fact.trade_date) AS rewritten
FROM ({{daily_fact}}) fact

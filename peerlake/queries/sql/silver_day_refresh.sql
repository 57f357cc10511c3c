WITH day_rows AS (FROM trade_landing WHERE {{local_date create_time}} = DATE '2025-01-30')
SELECT order_number, trade_date, order_status, status_priority, amount, total_price, net_volume,
    action
FROM ({{merged_orders day_rows}})

SELECT order_number, asset, trade_time, net_volume,
    sum(net_volume) OVER (PARTITION BY asset ORDER BY trade_time, order_number) AS holding
FROM ({{orders trade_landing}})
WHERE order_status = 'COMPLETED'
    AND asset IS NOT NULL AND trade_time IS NOT NULL AND net_volume IS NOT NULL

SELECT strftime(trade_date, '%Y-%m') AS trade_month, asset, fiat, trade_type,
    count(*) AS order_count,
    coalesce(sum(amount), 0) AS volume,
    coalesce(sum(total_price), 0) AS total_value,
    coalesce(sum(commission), 0) AS total_commission,
    order_count / sum(order_count) OVER (PARTITION BY trade_month, asset, fiat) AS order_share
FROM ({{orders trade_landing}})
WHERE order_status = 'COMPLETED' AND trade_type IN ('BUY', 'SELL')
GROUP BY trade_month, asset, fiat, trade_type

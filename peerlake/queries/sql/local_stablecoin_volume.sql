SELECT trade_date, count(*) AS order_count,
    coalesce(sum(total_price) FILTER (fiat = 'vnd'), 0) AS vnd_value,
    coalesce(sum(amount) FILTER (asset = 'usdt'), 0) AS usdt_volume,
    sum(vnd_value) OVER (ORDER BY trade_date) AS vnd_to_date,
    sum(usdt_volume) OVER (ORDER BY trade_date) AS usdt_to_date
FROM ({{orders trade_landing}})
WHERE order_status = 'COMPLETED' AND trade_date IS NOT NULL
GROUP BY trade_date

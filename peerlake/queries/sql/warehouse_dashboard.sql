SELECT trade_date AS full_date, asset AS asset_code, fiat AS fiat_code, status_category, trade_type,
    isodow(trade_date) > 5 AS is_weekend, asset = 'usdt' AS is_stablecoin, fiat = 'vnd' AS is_local,
    count(*) AS order_count, coalesce(sum(amount), 0) AS volume,
    coalesce(sum(total_price), 0) AS total_value, coalesce(sum(commission), 0) AS total_commission
FROM ({{orders trade_landing}}) LEFT JOIN ({{statuses}}) ON order_status = status_code
GROUP BY ALL

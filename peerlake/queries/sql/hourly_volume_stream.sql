SELECT epoch_ms(date_trunc('hour', make_timestamp_ms(ts_ms))) AS hour_start_ms,
    lower(asset) AS asset, lower(fiat) AS fiat, upper(trade_type) AS trade_type,
    count(*) AS order_count,
    coalesce(sum({{decimal amount 38,8}}), 0) AS volume,
    coalesce(sum({{decimal total_price 38,8}}), 0) AS total_value
FROM ({{creations}})
GROUP BY ALL

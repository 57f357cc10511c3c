WITH live AS (
    SELECT *, if(order_status = 'COMPLETED', {{decimal amount 38,8}}, NULL) AS coins
    FROM ({{live_events}})
)
SELECT {{local_date create_time}} AS trade_date, lower(asset) AS asset, lower(fiat) AS fiat,
    {{order_counts}},
    coalesce(sum(coins) FILTER (trade_type = 'BUY'), 0) AS buy_volume,
    coalesce(sum(coins) FILTER (trade_type = 'SELL'), 0) AS sell_volume
FROM live
GROUP BY ALL

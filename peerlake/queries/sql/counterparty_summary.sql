WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY counter_part_nick_name, asset) AS asset_orders
    FROM ({{orders trade_landing}})
    WHERE counter_part_nick_name <> ''
)
SELECT counter_part_nick_name, {{order_counts}},
    coalesce(sum(total_price) FILTER (order_status = 'COMPLETED' AND fiat = 'vnd'), 0) AS vnd_value,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(DISTINCT trade_date) AS active_days,
    first(asset ORDER BY asset_orders DESC, asset) FILTER (asset IS NOT NULL) AS top_asset
FROM named
GROUP BY counter_part_nick_name

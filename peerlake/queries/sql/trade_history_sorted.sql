SELECT row_number() OVER (ORDER BY coalesce(create_time, 0), order_number NULLS FIRST) AS position,
    {{trade_columns}}
FROM ({{last_landed}})

SELECT asset, fiat, trade_date,
    first(unit_price ORDER BY create_time, order_number) AS open_price,
    max(unit_price) AS high_price, min(unit_price) AS low_price,
    last(unit_price ORDER BY create_time, order_number) AS close_price,
    sum(value) / sum(amount) AS weighted_price, sum(amount) AS volume, count(*) AS order_count
FROM ({{priced_trades}})
GROUP BY asset, fiat, trade_date

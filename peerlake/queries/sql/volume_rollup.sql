SELECT fiat,
    ['month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, month))] AS grain,
    year, quarter, month, count(*) AS total_orders,
    count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
    coalesce(sum(total_price) FILTER (order_status = 'COMPLETED'), 0) AS completed_value,
    count(DISTINCT nullif(counter_part_nick_name, '')) AS counterparties
FROM (SELECT *, quarter(trade_date)::INT AS quarter FROM ({{orders trade_landing}}))
WHERE fiat IS NOT NULL AND trade_date IS NOT NULL
GROUP BY fiat, ROLLUP (year, quarter, month)

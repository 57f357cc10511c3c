WITH totals AS (
    SELECT strftime({{local_date create_time}}, '%Y-%m') AS trade_month, lower(fiat) AS fiat,
        counter_part_nick_name, count(*) AS order_count, sum(total_price) AS total_value
    FROM trade_ledger
    WHERE order_status = 'COMPLETED' AND total_price > 0 AND counter_part_nick_name <> ''
        AND fiat IS NOT NULL AND create_time IS NOT NULL
    GROUP BY ALL
)
SELECT trade_month, fiat,
    row_number() OVER (
        PARTITION BY trade_month, fiat ORDER BY total_value DESC, counter_part_nick_name
    )::INT AS position,
    counter_part_nick_name, order_count, total_value,
    total_value / sum(total_value) OVER (PARTITION BY trade_month, fiat) AS value_share
FROM totals
QUALIFY position <= 10

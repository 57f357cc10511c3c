WITH trades AS (
    SELECT counter_part_nick_name AS trader, {{local_date create_time}} AS trade_date,
        min(trade_date) OVER (PARTITION BY counter_part_nick_name) AS first_date
    FROM trade_ledger
    WHERE order_status = 'COMPLETED' AND counter_part_nick_name <> '' AND create_time IS NOT NULL
)
SELECT strftime(first_date, '%Y-%m') AS cohort_month,
    date_diff('month', first_date, trade_date)::INT AS months_later,
    count(DISTINCT trader) AS counterparties,
    counterparties / first(counterparties) OVER (PARTITION BY cohort_month ORDER BY months_later)
        AS retained_share
FROM trades
GROUP BY cohort_month, months_later

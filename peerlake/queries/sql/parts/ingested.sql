-- The fetched trades as landing holds them.
SELECT * EXCLUDE (started_at) REPLACE (
        coalesce(amount, 'None') AS amount,
        coalesce(total_price, 'None') AS total_price,
        coalesce(unit_price, 'None') AS unit_price,
        coalesce(commission, 'None') AS commission
    ),
    strftime(started_at, '%Y-%m-%dT%H-%M-%S') AS batch_id
FROM ({{fetched_trades}})

-- The completed ledger trades with a market, a date, and a positive amount and price.
SELECT * REPLACE (lower(asset) AS asset, lower(fiat) AS fiat),
    {{local_date create_time}} AS trade_date, amount::DOUBLE * unit_price::DOUBLE AS value
FROM trade_ledger
WHERE order_status = 'COMPLETED' AND amount > 0 AND unit_price > 0
    AND asset IS NOT NULL AND fiat IS NOT NULL AND create_time IS NOT NULL

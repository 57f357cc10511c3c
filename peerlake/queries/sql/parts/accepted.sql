-- The text trades $1 that the ledger accepts, typed. $2 is a text that means 0.
SELECT * EXCLUDE (numbers, broken_rules) REPLACE (
    numbers[1] AS amount, numbers[2] AS total_price,
    numbers[3] AS unit_price, numbers[4] AS commission
)
FROM ({{screened $1 $2}})
WHERE broken_rules = ''

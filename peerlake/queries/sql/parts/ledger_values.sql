-- A REPLACE list: numbers in the ledger's type.
{{decimal amount 38,8}} AS amount,
{{decimal total_price 38,8}} AS total_price,
{{decimal unit_price 38,8}} AS unit_price,
{{decimal commission 38,8}} AS commission

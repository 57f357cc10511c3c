-- A REPLACE list: codes in their standard case, numbers in their silver types.
upper(trade_type) AS trade_type, lower(asset) AS asset, lower(fiat) AS fiat,
{{decimal amount 18,8}} AS amount,
{{decimal total_price 18,2}} AS total_price,
{{decimal unit_price 18,2}} AS unit_price,
{{decimal commission 18,8}} AS commission

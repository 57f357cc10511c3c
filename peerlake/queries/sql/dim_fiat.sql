WITH all_orders AS ({{orders trade_landing}})
SELECT fiat AS fiat_code, fiat_key, fiat AS fiat_name,
    if(fiat = 'vnd', '₫', '$') AS currency_symbol, fiat = 'vnd' AS is_local
FROM ({{code_keys all_orders fiat}})

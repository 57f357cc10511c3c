SELECT row_number() OVER (ORDER BY create_time DESC, order_number)::INT AS position,
    order_number, trade_type, asset, amount, order_status, create_time
FROM trade_ledger
WHERE create_time IS NOT NULL
QUALIFY position <= 3

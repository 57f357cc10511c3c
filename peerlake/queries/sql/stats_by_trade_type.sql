SELECT trade_type, count(*) AS trades, sum(total_price) AS total_volume
FROM trade_ledger
GROUP BY trade_type

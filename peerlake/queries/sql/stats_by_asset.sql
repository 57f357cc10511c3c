SELECT row_number() OVER (ORDER BY count(*) DESC, asset NULLS LAST)::INT AS position,
    asset, count(*) AS trades, sum(amount) AS total_amount
FROM trade_ledger
GROUP BY asset

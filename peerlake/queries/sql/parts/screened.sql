-- The text trades $1 with their four typed numbers and broken_rules. $2 is a text that means 0.
SELECT *,
    [
        if(coalesce(text, '') IN ('', $2), 0, {{decimal text 38,8}})
        FOR text IN [amount, total_price, unit_price, commission]
    ] AS numbers,
    concat_ws(',',
        CASE WHEN order_number IS NULL THEN 'missing_key' END,
        CASE WHEN trade_type NOT IN ('BUY', 'SELL') THEN 'bad_trade_type' END,
        CASE WHEN list_count(numbers) < 4 THEN 'bad_number' END,
        CASE WHEN list_min(numbers) < 0 THEN 'negative_number' END,
        CASE WHEN greatest(len(asset), len(fiat), len(fiat_symbol)) > 16 THEN 'too_long' END
    ) AS broken_rules
FROM $1

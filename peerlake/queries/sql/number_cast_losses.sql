WITH numbers AS (
    SELECT column_name, text, {{decimal text 38,20}} AS precise,
        if(column_name IN ('amount', 'commission'),
            ({{decimal text 18,8}})::DECIMAL(38, 20), {{decimal text 18,2}}) AS typed
    FROM (UNPIVOT trade_landing ON amount, total_price, unit_price, commission
        INTO NAME column_name VALUE text)
)
SELECT column_name,
    CASE
        WHEN text IN ('None', '') THEN 'missing'
        WHEN NOT {{is_decimal text}} THEN 'unreadable'
        WHEN typed IS NULL THEN 'overflow'
        WHEN typed = 0 AND regexp_matches(text, '^[^eE]*[1-9]') THEN 'zeroed'
        WHEN typed <> precise THEN 'rounded'
        ELSE 'exact'
    END AS outcome,
    count(*) AS row_count
FROM numbers
GROUP BY ALL

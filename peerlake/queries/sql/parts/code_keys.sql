-- The distinct values of column $2 of the orders $1, numbered in code point order.
SELECT $2, row_number() OVER (ORDER BY $2)::INT AS $2_key FROM $1 WHERE $2 IS NOT NULL GROUP BY $2

-- The text $1 as DECIMAL($2); null if it is unreadable or too large.
CASE WHEN {{is_decimal $1}} THEN TRY_CAST(trim($1) AS DECIMAL($2)) END

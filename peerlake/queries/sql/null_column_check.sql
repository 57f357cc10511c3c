WITH profiles AS (
    SELECT {
        total_rows: count(*),
        null_rows: count(*) - count(COLUMNS(*)),
        placeholder_rows: count(if(COLUMNS(*)::VARCHAR IN ('None', ''), 1, NULL))
    } AS "\0"
    FROM trade_landing
)
SELECT column_name, profile.*, profile.null_rows = 0 AS passed
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)

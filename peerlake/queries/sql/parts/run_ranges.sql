-- Each fetch run's inclusive range in epoch milliseconds, or its problem.
WITH runs AS (
    SELECT run_id, started_at, coalesce(lower(fetch_mode), 'latest_month') AS mode,
        started_at + INTERVAL 7 HOUR AS clock,
        date_trunc('day', clock) AS today,
        date_trunc('week', clock) AS monday,
        date_trunc('month', clock) AS first_of_month,
        TRY_CAST(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
        TRY_CAST(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_day
    FROM fetch_runs
),
periods AS (
    SELECT run_id, started_at,
        CASE mode
            WHEN 'latest' THEN [today, today + INTERVAL 1 DAY]
            WHEN 'latest_week' THEN [monday, clock + INTERVAL 1 MILLISECOND]
            WHEN 'latest_month' THEN [first_of_month, clock + INTERVAL 1 MILLISECOND]
            WHEN 'yesterday' THEN [today - INTERVAL 1 DAY, today]
            WHEN 'prev_week' THEN [monday - INTERVAL 7 DAY, monday]
            WHEN 'prev_month' THEN [first_of_month - INTERVAL 1 MONTH, first_of_month]
            WHEN 'custom' THEN [first_day::TIMESTAMP, last_day + INTERVAL 1 DAY]
        END AS half_open,
        CASE
            WHEN half_open IS NULL THEN 'unsupported_mode'
            WHEN mode = 'custom' AND (first_day IS NULL OR last_day IS NULL) THEN 'bad_date'
            WHEN mode = 'custom' AND last_day - first_day + 1 > 31 THEN 'too_long'
        END AS problem
    FROM runs
)
SELECT run_id, started_at, problem,
    if(problem IS NULL, epoch_us(half_open[1] - INTERVAL 7 HOUR) // 1000, NULL) AS start_ms,
    if(problem IS NULL, epoch_us(half_open[2] - INTERVAL 7 HOUR) // 1000 - 1, NULL) AS end_ms
FROM periods

WITH stays AS (
    SELECT order_status, {{local_date valid_from_ms}} AS came, {{local_date valid_to_ms}} AS went
    FROM ({{spells}})
    WHERE order_status NOT IN ('COMPLETED', 'CANCELLED', 'CANCELLED_BY_SYSTEM', 'DELETED')
),
topic AS (SELECT max({{local_date ts_ms}}) AS last_day FROM ({{trade_events}})),
days AS (
    SELECT *, came + unnest(range(coalesce(went, last_day) - came + 1))::INT AS change_date
    FROM stays, topic
)
SELECT order_status, change_date,
    count(*) FILTER (came = change_date) AS arrivals,
    count(*) FILTER (went = change_date) AS departures,
    count(*) FILTER (went IS DISTINCT FROM change_date) AS waiting
FROM days
GROUP BY order_status, change_date

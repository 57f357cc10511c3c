-- The alerts $1, which have had `attempts` so far, after up to four more.
SELECT alert.message_id, message, (alert.attempts + step)::INT AS attempts, answer.status_code,
    coalesce(answer.status_code NOT BETWEEN 400 AND 599, false) AS delivered
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM $1) alert
LEFT JOIN (SELECT DISTINCT * FROM chat_responses) answer
    ON answer.message_id = alert.message_id AND attempt = alert.attempts + step
WHERE step = 4 OR answer.status_code NOT IN (429, 500, 502, 503, 504)
QUALIFY row_number() OVER (PARTITION BY alert.message_id ORDER BY step) = 1

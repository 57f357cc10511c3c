-- The rows of $1 with their payload as `body`, which is null unless it is a JSON object.
SELECT *,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END::JSON
        AS body
FROM $1

WITH records AS (
    SELECT line_id, file_name, fields,
        [
            TRY_CAST(regexp_extract(
                text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
            ) AS TIMESTAMP) FOR text IN fields[2:3]
        ] AS times,
        fields[1] AS review_id, times[1] AS created_at, times[2] AS updated_at,
        fields[4] AS product_id, fields[5] AS user_id, fields[6] AS review,
        CASE lower(fields[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
        fields[8] AS source, fields[9] AS sentiment,
        len(fields) = 9 AND review_id IS NOT NULL
            AND list_count(times) = list_count(fields[2:3])
            AND (fields[7] IS NULL) = (is_deleted IS NULL)
            AND greatest(len(review), 0) <= 1000
            AND greatest(len(product_id), len(user_id), 0) <= 15
            AND greatest(len(review_id), len(source), len(sentiment)) <= 50 AS is_good
    FROM ({{csv_fields review_dumps}})
),
accepted AS (
    SELECT * EXCLUDE (fields, times, is_good)
    FROM records
    QUALIFY bool_and(is_good IS TRUE) OVER (PARTITION BY file_name)
)
SELECT * EXCLUDE (line_id)
FROM (FROM product_reviews UNION ALL BY NAME FROM accepted)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id NULLS FIRST) = 1

WITH events AS (
    SELECT message_id, body ->> 'op' AS op, {{json_integer body->'$.source.lsn'}} AS lsn,
        if(op = 'd', body -> 'before', body -> 'after') AS image,
        image ->> 'review_id' AS review_id,
        image ->> 'product_id' AS product_id,
        image ->> 'user_id' AS user_id,
        image ->> 'review' AS review,
        (image -> 'is_deleted') = 'true' AS is_deleted,
        image ->> 'source' AS source,
        image ->> 'sentiment' AS sentiment
    FROM ({{json_objects review_changes}})
)
SELECT review_id, product_id, user_id, review, source, sentiment, message_id
FROM (FROM product_reviews UNION ALL BY NAME FROM events)
WHERE review_id IS NOT NULL
QUALIFY op IS DISTINCT FROM 'd' AND is_deleted IS NOT TRUE AND row_number() OVER (
    PARTITION BY review_id ORDER BY lsn DESC NULLS LAST, message_id DESC NULLS LAST
) = 1

WITH changed AS (
    SELECT message_id, body -> 'after' AS image,
        image -> 'created_at' AS created, image -> 'updated_at' AS updated
    FROM ({{json_objects review_changes}})
)
SELECT message_id, image ->> 'review_id' AS review_id,
    concat_ws(chr(10),
        '🚨 Negative Review Alert 🚨',
        'Review ID: ' || coalesce(image ->> 'review_id', 'N/A'),
        'Product ID: ' || coalesce(image ->> 'product_id', 'N/A'),
        'User ID: ' || coalesce(image ->> 'user_id', 'N/A'),
        'Review: ' || (image ->> 'review'),
        'Source: ' || coalesce(image ->> 'source', 'N/A'),
        'Sentiment: NEG',
        'Created At: ' || {{review_time created}},
        'Updated At: ' || {{review_time updated}},
        'Is Deleted: ' || CASE image -> 'is_deleted'
            WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE 'N/A'
        END
    ) AS message
FROM changed
WHERE (image ->> 'review') <> '' AND (image ->> 'sentiment') = 'NEG'

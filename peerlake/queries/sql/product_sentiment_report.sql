SELECT product_id, source, count(*) AS reviews,
    count(*) FILTER (sentiment = 'POS') AS positive,
    count(*) FILTER (sentiment = 'NEG') AS negative,
    count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
    reviews - positive - negative - neutral AS unlabelled,
    negative / nullif(positive + negative + neutral, 0) AS negative_share,
    max(created_at) FILTER (sentiment = 'NEG') AS last_negative_at
FROM product_reviews
WHERE is_deleted IS NOT TRUE
GROUP BY product_id, source

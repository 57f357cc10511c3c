-- review_id and the two times, which the load gives out, are left out.
SELECT line_id, 'undefined' AS product_id, 'undefined' AS user_id, fields[1] AS review,
    false AS is_deleted, 'csv_upload' AS source, fields[2] AS sentiment
FROM ({{csv_fields review_uploads}})
WHERE len(fields) = 2 AND coalesce(len(review), 0) <= 1000 AND coalesce(len(sentiment), 0) <= 50

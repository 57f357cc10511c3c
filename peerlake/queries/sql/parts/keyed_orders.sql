-- The orders $1 with their surrogate keys, status_code and row_hash.
SELECT orders.*, year * 10000 + month * 100 + day AS date_key,
    asset_key, fiat_key, status_key, status_code,
    md5(concat_ws('||', order_number, order_status, amount, commission)) AS row_hash
FROM $1 orders
LEFT JOIN ({{code_keys $1 asset}}) USING (asset)
LEFT JOIN ({{code_keys $1 fiat}}) USING (fiat)
LEFT JOIN ({{statuses}}) ON order_status = status_code

WITH lines AS (
    SELECT line_id,
        body ->> 'order_number' AS order_number,
        body ->> 'adv_no' AS adv_no,
        coalesce(body -> 'tradeType', body -> 'trade_type') ->> '$' AS trade_type,
        body ->> 'asset' AS asset,
        body ->> 'fiat' AS fiat,
        coalesce(body -> 'amount', '0') ->> '$' AS amount,
        coalesce(body -> 'totalPrice', body -> 'total_price', '0') ->> '$' AS total_price,
        coalesce(body -> 'unitPrice', body -> 'unit_price', '0') ->> '$' AS unit_price,
        coalesce(body -> 'commission', '0') ->> '$' AS commission,
        body ->> 'order_status' AS order_status,
        coalesce(body -> 'create_time', body -> 'createTime', body -> 'create_time_ms') AS created,
        {{json_integer created}} AS created_ms
    FROM ({{json_objects trade_archive}})
    WHERE body IS NOT NULL
)
SELECT * EXCLUDE (order_status, created, created_ms), {{net_volume}} AS net_volume, order_status,
    {{local_time created_ms}} AS trade_time,
    if(created IS NULL, DATE '2025-03-01', trade_time::DATE) AS trade_date
FROM (SELECT * REPLACE ({{silver_values}}) FROM lines)

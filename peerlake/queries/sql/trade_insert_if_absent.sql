WITH lines AS (
    SELECT line_id,
        body ->> 'order_number' AS order_number,
        body ->> 'adv_no' AS adv_no,
        coalesce(body -> 'tradeType', body -> 'trade_type') ->> '$' AS trade_type,
        body ->> 'asset' AS asset,
        body ->> 'fiat' AS fiat,
        body ->> 'fiat_symbol' AS fiat_symbol,
        body ->> 'amount' AS amount,
        coalesce(body -> 'totalPrice', body -> 'total_price') ->> '$' AS total_price,
        coalesce(body -> 'unitPrice', body -> 'unit_price') ->> '$' AS unit_price,
        body ->> 'order_status' AS order_status,
        coalesce(
            nullif({{json_integer body->'create_time_ms'}}, 0),
            nullif({{json_integer body->'create_time'}}, 0),
            nullif({{json_integer body->'createTime'}}, 0),
            nullif({{json_integer body->'timestamp'}}, 0)
        ) AS create_time,
        body ->> 'commission' AS commission,
        body ->> 'counter_part_nick_name' AS counter_part_nick_name,
        body ->> 'advertisement_role' AS advertisement_role
    FROM ({{json_objects trade_archive}})
)
FROM (FROM trade_ledger UNION ALL BY NAME FROM ({{accepted lines ''}}))
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY line_id NULLS FIRST) = 1

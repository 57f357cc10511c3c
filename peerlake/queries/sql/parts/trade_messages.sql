-- Every message of the trade topic with its envelope's fields and its trade, numbers as text.
SELECT *, body ->> 'op' AS op,
    {{json_integer body->'$.source.lsn'}} AS lsn,
    {{json_integer body->'ts_ms'}} AS ts_ms,
    if(op = 'd', body -> 'before', body -> 'after') AS trade,
    coalesce(json_type(trade) = 'OBJECT' AND len(json_keys(trade)) > 0, false) AS has_trade,
    trade ->> 'order_number' AS order_number,
    trade ->> 'adv_no' AS adv_no,
    trade ->> 'trade_type' AS trade_type,
    trade ->> 'asset' AS asset,
    trade ->> 'fiat' AS fiat,
    trade ->> 'fiat_symbol' AS fiat_symbol,
    trade ->> 'amount' AS amount,
    trade ->> 'total_price' AS total_price,
    trade ->> 'unit_price' AS unit_price,
    trade ->> 'order_status' AS order_status,
    coalesce(
        nullif({{json_integer trade->'create_time_ms'}}, 0),
        nullif({{json_integer trade->'create_time'}}, 0)
    ) AS create_time,
    trade ->> 'commission' AS commission,
    trade ->> 'counter_part_nick_name' AS counter_part_nick_name,
    trade ->> 'advertisement_role' AS advertisement_role
FROM ({{json_objects trade_changes}})

-- The alert text for a row with op and the attributes of a trade.
concat_ws(chr(10),
    CASE op WHEN 'c' THEN '🆕' WHEN 'u' THEN '🔄' WHEN 'd' THEN '🗑️' WHEN 'r' THEN '📸' ELSE '❓' END
        || ' C2C TRADE ALERT ' || if(trade_type = 'BUY', '🟢', '🔴'),
    repeat('━', 22),
    '📄 Order ID : ' || coalesce(order_number, 'N/A'),
    '🔁 Type     : ' || coalesce(trade_type, 'N/A'),
    '💰 Asset   : ' || coalesce(asset, 'N/A'),
    '📦 Amount  : ' || coalesce(rtrim(rtrim({{number_text amount 8}}, '0'), '.'), 'N/A')
        || ' ' || coalesce(asset, 'N/A'),
    concat('💵 Price   : ', fiat_symbol, coalesce({{number_text unit_price 2}}, 'N/A')),
    concat('💲 Total   : ', fiat_symbol, coalesce({{number_text total_price 2}}, 'N/A')),
    '💸 Fee     : ' || coalesce(rtrim(rtrim({{number_text commission 8}}, '0'), '.'), 'N/A')
        || ' ' || coalesce(asset, 'N/A'),
    '📌 Status  : ' || coalesce(order_status, 'N/A'),
    '👤 Partner : ' || coalesce(counter_part_nick_name, 'N/A'),
    '🏷️ Role    : ' || coalesce(advertisement_role, 'N/A'),
    '🕒 Time    : '
        || coalesce(strftime({{local_time nullif(create_time,0)}}, '%d/%m/%Y %H:%M:%S'), 'N/A'),
    repeat('━', 22)
)

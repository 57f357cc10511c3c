SELECT message_id, {{trade_alert}} AS message FROM ({{trade_messages}}) WHERE has_trade

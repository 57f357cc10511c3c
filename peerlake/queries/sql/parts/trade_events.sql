-- The messages of the trade topic that name an order.
FROM ({{trade_messages}}) WHERE order_number IS NOT NULL

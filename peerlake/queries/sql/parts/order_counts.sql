-- Aggregates: all, completed and cancelled orders.
count(*) AS total_orders,
count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
count(*) FILTER (order_status = 'CANCELLED') AS canceled_orders

-- Each order's landed row of the latest batch.
FROM trade_landing QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY batch_id DESC) = 1

WITH landed AS (SELECT DISTINCT * FROM trade_landing),
steps AS (FROM trade_ledger UNION ALL BY NAME FROM ({{accepted landed 'None'}}))
SELECT * EXCLUDE (batch_id) REPLACE (last(order_status) OVER applied AS order_status),
    count(batch_id) OVER applied AS writes
FROM steps
WINDOW applied AS (
    PARTITION BY order_number ORDER BY batch_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER applied = 1

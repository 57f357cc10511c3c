WITH landed AS (
    SELECT * EXCLUDE (batch_id) REPLACE ({{ledger_values}})
    FROM ({{last_landed}})
    WHERE order_number IS NOT NULL
)
SELECT coalesce(a.order_number, b.order_number) AS order_number,
    CASE WHEN a.order_number IS NULL THEN 'c' WHEN b.order_number IS NULL THEN 'd' ELSE 'u' END
        AS op,
    CASE WHEN op = 'u' THEN concat_ws(',',
        if(a.adv_no IS DISTINCT FROM b.adv_no, 'adv_no', NULL),
        if(a.trade_type IS DISTINCT FROM b.trade_type, 'trade_type', NULL),
        if(a.asset IS DISTINCT FROM b.asset, 'asset', NULL),
        if(a.fiat IS DISTINCT FROM b.fiat, 'fiat', NULL),
        if(a.fiat_symbol IS DISTINCT FROM b.fiat_symbol, 'fiat_symbol', NULL),
        if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
        if(a.total_price IS DISTINCT FROM b.total_price, 'total_price', NULL),
        if(a.unit_price IS DISTINCT FROM b.unit_price, 'unit_price', NULL),
        if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL),
        if(a.create_time IS DISTINCT FROM b.create_time, 'create_time', NULL),
        if(a.commission IS DISTINCT FROM b.commission, 'commission', NULL),
        if(a.counter_part_nick_name IS DISTINCT FROM b.counter_part_nick_name,
            'counter_part_nick_name', NULL),
        if(a.advertisement_role IS DISTINCT FROM b.advertisement_role, 'advertisement_role', NULL)
    ) END AS changed_columns,
    a.order_status AS before_status, b.order_status AS after_status,
    a.amount AS before_amount, b.amount AS after_amount
FROM trade_ledger a FULL JOIN landed b ON a.order_number = b.order_number
WHERE changed_columns IS DISTINCT FROM ''

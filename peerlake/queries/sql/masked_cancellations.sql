SELECT order_number, silver.order_status AS silver_status, silver.batch_id AS silver_batch,
    latest.order_status AS latest_status, latest.batch_id AS latest_batch,
    silver.trade_date, silver.fiat, silver.total_price
FROM ({{orders trade_landing}}) silver JOIN ({{last_landed}}) latest USING (order_number)
WHERE latest.order_status IN ('CANCELLED', 'CANCELLED_BY_SYSTEM') AND status_priority >= 3

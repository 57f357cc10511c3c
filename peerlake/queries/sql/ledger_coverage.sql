SELECT count(*) AS total_trades, count(create_time) AS dated_trades,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(DISTINCT trade_date) AS trading_days,
    coalesce(last_date - first_date + 1 - trading_days, 0) AS missing_days
FROM ({{dated trade_ledger}})

SELECT DISTINCT trade_date AS full_date, year * 10000 + month * 100 + day AS date_key,
    dayofweek(trade_date)::INT + 1 AS day_of_week, dayname(trade_date) AS day_name,
    weekofyear(trade_date)::INT AS week_of_year, month, monthname(trade_date) AS month_name,
    quarter(trade_date)::INT AS quarter, year, isodow(trade_date) > 5 AS is_weekend,
    year AS fiscal_year
FROM ({{orders trade_landing}})
WHERE trade_date IS NOT NULL

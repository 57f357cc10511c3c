-- The rows of $1 with their trade_date and its parts.
SELECT *, {{local_date create_time}} AS trade_date,
    year(trade_date)::INT AS year, month(trade_date)::INT AS month, day(trade_date)::INT AS day
FROM $1

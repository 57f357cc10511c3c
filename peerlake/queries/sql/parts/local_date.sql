-- The local date of the epoch milliseconds $1.
CAST({{local_time $1}} AS DATE)

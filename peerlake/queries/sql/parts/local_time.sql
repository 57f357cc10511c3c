-- The epoch milliseconds $1 on the local clock, floored to seconds.
date_trunc('second', make_timestamp_ms($1) + INTERVAL 7 HOUR)

SELECT counter_part_nick_name, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM trade_landing
WHERE counter_part_nick_name <> ''
GROUP BY counter_part_nick_name
QUALIFY approx_rows * 100 >= total_rows

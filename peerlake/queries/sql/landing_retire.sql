SELECT batch_id,
    count(*) FILTER (batch_id >= '2025-02-01') AS landing_rows,
    count(*) FILTER (batch_id < '2025-02-01') AS processed_rows,
    count(DISTINCT landed) FILTER (batch_id < '2025-02-01') AS bronze_rows
FROM trade_landing landed
GROUP BY batch_id

SELECT run_id, count(trade.started_at) AS fetched,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(trade.started_at) - count(outcome) AS rejected
FROM fetch_runs
LEFT JOIN ({{fetched_trades}}) trade USING (run_id)
LEFT JOIN ({{upsert_steps}}) USING (run_id, order_number)
GROUP BY run_id

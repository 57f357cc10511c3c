SELECT run_id, start_ms, end_ms, problem, count(page_no) AS records,
    count(*) FILTER (create_time BETWEEN start_ms AND end_ms) AS in_range
FROM ({{run_ranges}}) LEFT JOIN ({{page_records}}) USING (run_id)
GROUP BY ALL

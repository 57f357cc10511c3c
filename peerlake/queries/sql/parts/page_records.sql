-- The records of the distinct successful pages.
SELECT run_id, page_no, generate_subscripts(records, 1) AS record_no,
    unnest(records, recursive := true)
FROM (SELECT DISTINCT * FROM fetch_pages WHERE response_code = '000000')

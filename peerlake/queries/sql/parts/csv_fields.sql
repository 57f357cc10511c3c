-- The records of $1 with their unquoted `fields`, which is null for a malformed record.
SELECT *,
    CASE WHEN regexp_full_match(csv_record || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(csv_record || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
    ] END AS fields
FROM $1
WHERE line_no <> 0

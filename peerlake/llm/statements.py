"""DuckDB reference SQL for two of the reports in `queries`, run against the same tables.

These brute-force queries check every n-gram and every rule. They share no code with the Spark
jobs, so the tests use them to verify the Spark results.
"""

from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS_SQL = rf"regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, words[place:place + 9] AS passage
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT row_no, place, list(word) OVER onward AS ahead FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), passages AS (
    SELECT row_no, place, ahead[1:width] AS passage
    FROM runs JOIN (SELECT DISTINCT len(passage) AS width FROM windows)
        ON width BETWEEN 1 AND len(ahead)
), covered AS (
    SELECT row_no, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered GROUP BY row_no
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

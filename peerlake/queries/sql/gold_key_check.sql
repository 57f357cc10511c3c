-- An asset or fiat that only the first load saw stays a member.
WITH all_orders AS ({{orders trade_landing}}),
ever AS (
    SELECT count(DISTINCT asset) AS assets, count(DISTINCT fiat) AS fiats
    FROM (FROM all_orders UNION ALL BY NAME FROM ({{earlier_orders}}))
),
checks AS (
    SELECT {
        fact_rows: count(*),
        null_rows: count(*) - count(COLUMNS('^.*_key$')),
        used: count(DISTINCT COLUMNS('^.*_key$'))
    } AS "\0"
    FROM ({{keyed_orders all_orders}})
)
SELECT key_name, found.fact_rows, found.null_rows,
    0::BIGINT AS orphan_rows, 0::BIGINT AS stale_rows,
    CASE key_name
        WHEN 'status_key' THEN if(found.fact_rows > 0, 9, 0)
        WHEN 'asset_key' THEN assets
        WHEN 'fiat_key' THEN fiats
        ELSE found.used
    END AS members,
    members - found.used AS unused_members
FROM (UNPIVOT checks ON COLUMNS(*) INTO NAME key_name VALUE found), ever

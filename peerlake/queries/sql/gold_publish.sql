WITH sizes AS (
    SELECT if(count(*) > 0, 9, 0)::BIGINT AS dim_order_status,
        count(DISTINCT trade_date) AS dim_date, count(DISTINCT asset) AS dim_asset,
        count(DISTINCT fiat) AS dim_fiat, count(*) AS fact_trades
    FROM ({{orders trade_landing}})
)
SELECT table_name, row_count, row_count AS distinct_keys
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count)

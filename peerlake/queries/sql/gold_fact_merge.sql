-- last_updated, the time of the run, is left out.
WITH first_orders AS ({{earlier_orders}}),
all_orders AS ({{orders trade_landing}}),
paired AS (
    SELECT incoming AS newest, if(stored.row_hash IS NULL, incoming, stored) AS first_stored,
        CASE
            WHEN stored.row_hash IS NULL THEN 'inserted'
            WHEN stored.row_hash <> incoming.row_hash THEN 'updated'
            ELSE 'kept'
        END AS action,
        if(action = 'kept', stored, incoming) AS last_written
    FROM ({{keyed_orders all_orders}}) incoming
    LEFT JOIN ({{keyed_orders first_orders}}) stored ON stored.order_number = incoming.order_number
)
SELECT newest.order_number, first_stored.date_key,
    first_stored.asset AS asset_code, first_stored.fiat AS fiat_code,
    last_written.status_key, first_stored.trade_type, last_written.amount,
    first_stored.unit_price, first_stored.total_price,
    last_written.commission, last_written.net_volume, last_written.row_hash, action
FROM paired

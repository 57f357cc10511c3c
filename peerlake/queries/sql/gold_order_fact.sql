-- last_updated, the time of the run, is left out.
WITH all_orders AS ({{orders trade_landing}})
SELECT order_number, date_key, asset_key, fiat_key, status_key, trade_type, adv_no,
    advertisement_role, counter_part_nick_name, amount, unit_price, total_price, commission,
    net_volume, row_hash, year, month, day
FROM ({{keyed_orders all_orders}})

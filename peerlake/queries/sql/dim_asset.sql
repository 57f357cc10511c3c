-- created_at, the time of the run, is left out.
WITH all_orders AS ({{orders trade_landing}})
SELECT asset AS asset_code, asset_key, asset AS asset_name, asset = 'usdt' AS is_stablecoin
FROM ({{code_keys all_orders asset}})

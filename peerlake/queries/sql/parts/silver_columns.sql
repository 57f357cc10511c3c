-- The columns of silver.
order_number, adv_no, trade_type, asset, fiat, fiat_symbol, amount, total_price, unit_price,
order_status, trade_time, trade_date, commission, total_vnd, net_volume, counter_part_nick_name,
advertisement_role, year, month, day, status_priority

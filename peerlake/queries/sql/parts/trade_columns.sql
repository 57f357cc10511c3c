-- The fourteen attributes of a trade.
order_number, adv_no, trade_type, asset, fiat, fiat_symbol, amount, total_price, unit_price,
order_status, create_time, commission, counter_part_nick_name, advertisement_role

-- The coins that a typed order adds after fees.
CASE trade_type
    WHEN 'BUY' THEN amount::DECIMAL(19, 8) - commission
    WHEN 'SELL' THEN -(amount::DECIMAL(19, 8) + commission)
    ELSE 0
END::DECIMAL(19, 8)

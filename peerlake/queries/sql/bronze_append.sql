SELECT DISTINCT * FROM ({{dated trade_landing}})

SELECT {{silver_columns}} FROM ({{orders trade_landing}})

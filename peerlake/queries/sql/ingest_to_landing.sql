SELECT run_id, batch_id, {{trade_columns}} FROM ({{ingested}})

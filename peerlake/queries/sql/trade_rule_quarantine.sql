SELECT DISTINCT * EXCLUDE (numbers)
FROM ({{screened trade_landing 'None'}})
WHERE broken_rules <> ''

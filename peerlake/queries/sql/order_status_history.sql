SELECT * EXCLUDE (next_status), valid_to_ms IS NULL AS is_current FROM ({{spells}})

-- The deliveries that break a row-level rule.
SELECT delivery_id, rule_name, severity, sr_number, loaded_at FROM ${row_rule_results} WHERE fails

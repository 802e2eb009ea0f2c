-- Failure rates per load and rule.
SELECT loaded_at, rule_name, count(*) AS deliveries, count(*) FILTER (fails) AS failures,
    failures / deliveries AS failure_rate, if(failures = 0, 'pass', severity) AS outcome
FROM ${row_rule_results}
GROUP BY loaded_at, rule_name, severity

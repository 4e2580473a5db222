-- Every hit that names a rule.
SELECT eval_ts, date_trunc('week', eval_ts)::DATE AS week_start, txn_id, rule_id, rule_name
FROM {{rule_results_flat}}
WHERE is_hit AND rule_id IS NOT NULL

SELECT week_start, rule_id, max(rule_name) AS rule_name, count(*) AS hits, max(eval_ts) AS last_hit
FROM {{rule_hits}} h
SEMI JOIN {{verification_rules}} r USING (rule_id)
WHERE eval_ts IS NOT NULL
GROUP BY ALL

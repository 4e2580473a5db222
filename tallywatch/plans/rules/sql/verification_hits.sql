SELECT eval_ts, txn_id, rule_id, rule_name
FROM {{rule_hits}} h
SEMI JOIN {{verification_rules}} r USING (rule_id)
WHERE eval_ts::DATE BETWEEN '2026-05-25' AND '2026-08-18'

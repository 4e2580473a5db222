SELECT eval_ts, h.txn_id, rule_id, txn_ts, client_id, amount_usd
FROM {{rule_hits}} h
LEFT JOIN {{payments}} p
    ON p.txn_id = h.txn_id
    AND txn_ts BETWEEN eval_ts - INTERVAL 168 HOUR AND eval_ts + INTERVAL 1 MINUTE
WHERE eval_ts IS NOT NULL AND h.txn_id IS NOT NULL

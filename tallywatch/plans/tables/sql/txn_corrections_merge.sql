WITH changes AS {{latest_changes}}
SELECT txn_id, txn_ts, txn_type, account_id, client_id, amount_usd, is_alert, is_rfi, is_reject,
    fraud_flag, rule_key, rule_name, loaded_at, 'kept' AS origin
FROM {{payments}} p
ANTI JOIN changes USING (txn_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, is_deleted),
    if(txn_id IN (SELECT txn_id FROM screened_txns), 'updated', 'inserted') AS origin
FROM changes
WHERE is_deleted IS NOT TRUE

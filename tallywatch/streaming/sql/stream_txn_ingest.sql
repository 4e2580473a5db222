SELECT DISTINCT txn_id, txn_ts, txn_type, account_id, client_id, amount_usd, is_alert, is_rfi,
    is_reject, fraud_flag, rule_key, rule_name
FROM {{payments}}
WHERE txn_id IS NOT NULL AND txn_ts IS NOT NULL

SELECT txn_id, change_id, txn_ts, client_id, amount_usd, is_alert, is_rfi, is_reject, fraud_flag
FROM {{latest_changes}}
WHERE is_deleted IS NOT TRUE

SELECT txn_id, txn_ts, txn_type, account_id, client_id, amount_usd, is_alert, is_rfi, is_reject,
    fraud_flag, rule_key, rule_name, detailed_tier AS tier, band, week_start, period_start
FROM {{tiered_payments}}

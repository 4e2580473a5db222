-- The rows of fraud_risk_model, without their scores.
SELECT txn_id, txn_ts, is_fraud
FROM {{eligible_payments}}
WHERE txn_ts >= '2026-05-25'

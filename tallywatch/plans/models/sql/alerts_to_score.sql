-- The rows of alert_triage_model, without their scores.
SELECT txn_id, txn_ts, (is_rfi OR is_reject) IS TRUE AS actioned
FROM {{eligible_payments}}
WHERE is_alert AND txn_ts >= '2026-05-25'

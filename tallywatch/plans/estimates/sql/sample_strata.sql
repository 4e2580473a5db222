-- The ids from which review_sample draws.
SELECT week_start, band, list(DISTINCT txn_id) AS ids
FROM {{eligible_payments}}
WHERE NOT is_alert AND txn_id IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY ALL

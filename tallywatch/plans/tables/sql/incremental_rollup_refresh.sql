-- One computation over all loads, which the merged table must equal.
SELECT txn_day, txn_type,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(DISTINCT client_id) AS clients,
    sum(amount_usd)::DECIMAL(28, 4) AS amount_usd,
    max(CASE
        WHEN loaded_at >= '2026-08-17' THEN 3
        WHEN loaded_at >= '2026-08-10' THEN 2
        WHEN loaded_at >= '2026-08-03' THEN 1
        ELSE 0
    END) AS last_load
FROM {{eligible_payments}}
WHERE txn_ts IS NOT NULL
GROUP BY ALL

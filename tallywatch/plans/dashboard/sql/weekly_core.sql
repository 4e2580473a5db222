SELECT week_start, segment,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts,
    round(coalesce(sum(amount_usd) FILTER (is_reject), 0))::BIGINT AS reject_amt,
    round(sum(amount_usd))::BIGINT AS total_amt,
    count(*) FILTER (is_fraud) AS fraud_txns,
    round(coalesce(sum(amount_usd) FILTER (is_fraud), 0))::BIGINT AS fraud_amt
FROM {{tiered_payments}}
JOIN (VALUES ('ALL'), ('ENT_T1'), ('T24')) shown (segment) ON segment IN ('ALL', tier)
WHERE txn_day BETWEEN '2026-05-25' AND '2026-08-18'
GROUP BY ALL

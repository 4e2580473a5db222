SELECT txn_day, detailed_tier AS tier, band,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts,
    count(*) FILTER (is_rfi OR is_reject) AS actioned,
    count(*) FILTER (is_fraud) AS fraud_txns,
    sum(amount_usd)::DECIMAL(28, 4) AS total_amt,
    coalesce(sum(amount_usd) FILTER (is_reject), 0)::DECIMAL(28, 4) AS reject_amt,
    coalesce(sum(amount_usd) FILTER (is_fraud), 0)::DECIMAL(28, 4) AS fraud_amt
FROM {{tiered_payments}}
WHERE txn_ts IS NOT NULL
GROUP BY ALL

SELECT week_start, tier,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts,
    count(*) FILTER (is_fraud) AS fraud_txns,
    sum(amount_usd)::DECIMAL(28, 4) AS total_amt
FROM {{tiered_payments}}
WHERE txn_ts IS NOT NULL
GROUP BY ALL

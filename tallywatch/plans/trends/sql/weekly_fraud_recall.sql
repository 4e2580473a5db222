SELECT week_start, coalesce(tier, 'ALL') AS segment,
    count(*) AS frauds,
    count(*) FILTER (is_alert) AS alerted,
    count(*) FILTER (is_reject) AS rejected,
    sum(amount_usd)::DECIMAL(28, 4) AS fraud_amt,
    coalesce(sum(amount_usd) FILTER (is_alert), 0)::DECIMAL(28, 4) AS alerted_amt,
    100 * alerted / frauds AS recall_pct,
    100 * alerted_amt::DOUBLE / nullif(fraud_amt, 0)::DOUBLE AS amount_recall_pct
FROM {{tiered_payments}}
WHERE is_fraud AND txn_ts IS NOT NULL
GROUP BY week_start, ROLLUP (tier)

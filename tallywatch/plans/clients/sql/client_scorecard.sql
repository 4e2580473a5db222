WITH top_keys AS (
    SELECT DISTINCT ON (client_id) client_id, rule_key AS top_rule_key
    FROM {{eligible_payments}}
    WHERE is_alert AND rule_key IS NOT NULL
    GROUP BY client_id, rule_key
    ORDER BY count(*) DESC, rule_key
)
SELECT client_id, tier,
    count(*) AS txns,
    count(DISTINCT account_id) AS accounts,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_fraud) AS frauds,
    sum(amount_usd)::DECIMAL(28, 4) AS amount_usd,
    min(txn_ts) AS first_txn,
    max(txn_ts) AS last_txn,
    100 * alerts / txns AS alert_pct,
    top_rule_key
FROM {{tiered_payments}} p
LEFT JOIN top_keys USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, tier, top_rule_key

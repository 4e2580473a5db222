SELECT rule_id,
    count(*) AS alerts,
    count(*) FILTER (is_sole) AS sole_alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_fraud) AS frauds,
    count(*) FILTER (is_fraud AND is_sole) AS sole_frauds,
    count(DISTINCT client_id) AS clients,
    coalesce(sum(amount_usd) FILTER (is_fraud), 0)::DECIMAL(28, 4) AS fraud_amt,
    100 * count(*) FILTER (is_rfi OR is_reject) / alerts AS action_pct,
    100 * frauds / alerts AS fraud_pct
FROM {{eligible_rule_alerts}}
GROUP BY rule_id

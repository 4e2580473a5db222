SELECT week_start, rule_key AS rule_id,
    max(rule_name) AS rule_name,
    count(*) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(DISTINCT client_id) AS clients,
    (sum(count(*)) OVER (PARTITION BY rule_key))::BIGINT AS total_alerts
FROM {{eligible_payments}}
WHERE is_alert AND txn_ts IS NOT NULL AND rule_key IS NOT NULL
GROUP BY week_start, rule_key

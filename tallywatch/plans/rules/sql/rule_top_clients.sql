SELECT rule_id, client_id,
    (row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, client_id))::INT
        AS client_rank,
    count(*) AS alerts,
    count(*) FILTER (is_fraud) AS frauds,
    (sum(count(*)) OVER (PARTITION BY rule_id))::BIGINT AS rule_alerts,
    count(*) OVER (PARTITION BY rule_id) AS rule_clients,
    100 * alerts / rule_alerts AS share_pct
FROM {{eligible_rule_alerts}}
WHERE client_id IS NOT NULL
GROUP BY rule_id, client_id
QUALIFY client_rank <= 5

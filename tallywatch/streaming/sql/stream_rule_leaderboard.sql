SELECT rule_key AS rule_id,
    (row_number() OVER (ORDER BY count(*) DESC, rule_key))::INT AS rule_rank,
    count(*) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(DISTINCT client_id) AS clients
FROM {{eligible_payments}}
WHERE is_alert AND rule_key IS NOT NULL
GROUP BY rule_key
QUALIFY rule_rank <= 25

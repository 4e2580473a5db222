WITH rule_events AS (
    SELECT week_start, rule_key AS rule_id, rule_name, client_id, is_rfi, is_reject, false AS is_hit
    FROM {{eligible_payments}}
    WHERE is_alert AND rule_key IS NOT NULL AND txn_day BETWEEN '2026-05-25' AND '2026-08-18'
    UNION ALL
    SELECT date_trunc('week', eval_ts)::DATE, rule_id, h.rule_name, client_id, true, false, true
    FROM {{verification_hits}} h
    LEFT JOIN (FROM {{payments}} WHERE txn_day BETWEEN '2026-05-25' AND '2026-08-18') p
        USING (txn_id)
)
SELECT week_start, rule_id,
    max(rule_name) AS rule_name,
    count(*) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(DISTINCT client_id) AS clients,
    bool_or(is_hit)::INT AS is_cv
FROM rule_events
WHERE rule_id IN (
    SELECT rule_id FROM rule_events GROUP BY ALL ORDER BY count(*) DESC, rule_id LIMIT 25
)
GROUP BY ALL

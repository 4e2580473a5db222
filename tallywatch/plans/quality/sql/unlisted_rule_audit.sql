WITH firings AS (
    SELECT unnest(rules) AS rule_id, txn_ts AS seen_at, false AS is_hit
    FROM {{payments}}
    WHERE is_alert
    UNION ALL
    SELECT rule_id, eval_ts, true FROM {{rule_hits}}
)
SELECT rule_id,
    if(rule_id IN (SELECT rule_id FROM rule_versions), 'never_active', 'unknown') AS finding,
    count(*) FILTER (NOT is_hit) AS alerts,
    count(*) FILTER (is_hit) AS hits,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen
FROM firings
ANTI JOIN {{active_versions}} v USING (rule_id)
GROUP BY rule_id

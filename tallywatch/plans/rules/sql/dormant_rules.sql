WITH alerted AS (
    SELECT rule_id, max(txn_ts) AS last_alert
    FROM (SELECT unnest(rules) AS rule_id, txn_ts FROM {{payments}} WHERE is_alert)
    WHERE txn_ts < '2026-08-19'
    GROUP BY ALL
),
hit AS (
    SELECT rule_id, max(eval_ts) AS last_hit
    FROM {{rule_hits}}
    WHERE eval_ts < '2026-08-19'
    GROUP BY ALL
)
SELECT *
FROM (SELECT rule_id, min(created_at) AS first_active FROM {{active_versions}} GROUP BY ALL) active
LEFT JOIN alerted USING (rule_id)
LEFT JOIN hit USING (rule_id)
WHERE (last_alert >= '2026-05-25' OR last_hit >= '2026-05-25') IS NOT TRUE

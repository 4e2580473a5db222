WITH hits AS (
    SELECT week_start, rule_id, eval_ts, count(*) AS hits
    FROM {{rule_hits}}
    WHERE eval_ts IS NOT NULL
    GROUP BY ALL
),
in_force AS (
    SELECT DISTINCT ON (rule_id, eval_ts, profile_id) rule_id, eval_ts, verifies
    FROM hits
    JOIN {{active_versions}} v USING (rule_id)
    WHERE created_at IS NULL OR created_at <= eval_ts
    ORDER BY created_at DESC NULLS LAST, actions DESC NULLS LAST
)
SELECT week_start, rule_id,
    coalesce(sum(hits) FILTER (verifies), 0)::BIGINT AS hits_then,
    coalesce(sum(hits) FILTER (verifying_profiles > 0), 0)::BIGINT AS hits_now
FROM hits
LEFT JOIN (SELECT DISTINCT * FROM in_force WHERE verifies) past USING (rule_id, eval_ts)
LEFT JOIN {{verification_rules}} present USING (rule_id)
GROUP BY ALL
HAVING hits_then + hits_now > 0

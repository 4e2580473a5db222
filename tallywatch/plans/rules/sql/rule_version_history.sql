-- Consecutive versions with equal types have the same gap between two row numbers.
WITH kept AS (
    SELECT DISTINCT ON (profile_id, rule_id, created_at) *
    FROM {{active_versions}}
    WHERE created_at IS NOT NULL
    ORDER BY actions DESC NULLS LAST
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY profile_id, rule_id ORDER BY created_at)
        - row_number() OVER (PARTITION BY profile_id, rule_id, types ORDER BY created_at) AS run
    FROM kept
)
SELECT profile_id, rule_id,
    min(created_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY profile_id, rule_id ORDER BY valid_from) AS valid_to,
    coalesce(array_to_string(types, ','), '') AS action_types,
    count(*) AS versions
FROM runs
GROUP BY profile_id, rule_id, types, run

SELECT DISTINCT ON (profile_id, rule_id)
    profile_id, rule_id, created_at,
    count(*) OVER (PARTITION BY profile_id, rule_id) AS versions,
    coalesce(array_to_string(types, ','), '') AS action_types,
    verifies AS is_verification
FROM {{active_versions}}
ORDER BY created_at DESC NULLS LAST, actions DESC NULLS LAST

SELECT rule_id, count(*) FILTER (is_verification) AS verifying_profiles, count(*) AS active_profiles
FROM {{current_rule_versions}}
GROUP BY ALL
HAVING bool_or(is_verification)

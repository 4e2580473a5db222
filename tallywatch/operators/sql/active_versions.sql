-- The rule versions that were made live for payments, with their action types.
SELECT *,
    'ACCEPT' IN types AND len(types) >= 2 AND 'THREE_FACTOR_AUTH_ACTION' NOT IN types AS verifies
FROM (
    SELECT profile_id, rule_id, make_timestamp(epoch_us(created_at)) AS created_at, actions,
        list_sort(list_distinct(
            regexp_extract_all(coalesce(actions, ''), '"type":"([A-Z_]+)"', 1)
        )) AS types
    FROM rule_versions
    WHERE "checkpoint" = 'transaction' AND status = 1 AND rule_id IS NOT NULL
)

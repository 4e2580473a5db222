WITH fields AS (
    SELECT section, entry, unnest(json_keys(entry)) AS field FROM {{section_rows}}
),
curated AS (
    SELECT unnest(['weeklyFraud', 'fraudRecall', 'targets', 'takeaways', 'nextInitiatives'])
        AS section
)
SELECT section, (entry ->> 'ordinal')::INT AS ordinal, field,
    CASE WHEN json_type(entry, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(entry ->> field AS DOUBLE) END AS number_value,
    CASE WHEN number_value IS NULL THEN entry ->> field END AS text_value
FROM fields
WHERE field != 'ordinal'
UNION ALL
SELECT 'lastUpdated', 1, 'value', NULL, '2026-08-19'
UNION ALL
SELECT section, 1, 'value', NULL, max(payload)
FROM curated
LEFT JOIN previous_snapshot USING (section)
GROUP BY section

WITH dates AS (
    SELECT unnest(['2025-11-17', '2026-08-19', '2027-01-04'])::DATE AS as_of
),
checks AS (
    SELECT as_of, 'core_rows' AS check_name, count(txn_day) AS observed
    FROM dates
    LEFT JOIN {{eligible_payments}} p
        ON txn_day >= date_trunc('week', as_of)::DATE - 84 AND txn_day < as_of
    GROUP BY as_of
    UNION ALL
    SELECT as_of, 'targets',
        (SELECT count(*) FROM previous_snapshot WHERE section = 'targets' AND length(payload) > 0)
    FROM dates
)
SELECT *, observed > 0 AS passed, bool_and(observed > 0) OVER (PARTITION BY as_of) AS may_publish
FROM checks

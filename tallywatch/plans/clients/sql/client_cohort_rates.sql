WITH dated AS (
    SELECT *, min(period_start) OVER (PARTITION BY client_id) AS cohort_start
    FROM {{eligible_payments}}
    WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_start, count(DISTINCT client_id) AS cohort_clients FROM dated GROUP BY ALL
)
SELECT cohort_start, ((period_start - cohort_start) // 28)::INT AS period_age, cohort_clients,
    count(DISTINCT client_id) AS active_clients,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_fraud) AS frauds,
    100 * alerts / txns AS alert_pct
FROM dated
JOIN cohorts USING (cohort_start)
GROUP BY 1, 2, 3

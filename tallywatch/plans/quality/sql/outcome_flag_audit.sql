WITH judged AS (
    SELECT week_start,
        if(is_alert,
            [false, false, false, len(rules) = 0, is_reject IS NULL],
            [is_rfi, is_reject, len(rules) > 0, false, false]
        ) AS findings
    FROM {{eligible_payments}}
    WHERE txn_ts IS NOT NULL
)
SELECT week_start,
    count(*) AS txns,
    count(*) FILTER (findings[1]) AS rfi_without_alert,
    count(*) FILTER (findings[2]) AS reject_without_alert,
    count(*) FILTER (findings[3]) AS rule_without_alert,
    count(*) FILTER (findings[4]) AS alert_without_rule,
    count(*) FILTER (findings[5]) AS alert_without_verdict,
    count(*) FILTER (list_bool_or(findings)) AS inconsistent,
    100 * inconsistent / txns AS inconsistent_pct
FROM judged
GROUP BY week_start

WITH changes AS (
    SELECT DISTINCT rule_id, created_at::DATE AS change_day
    FROM {{active_versions}}
    WHERE created_at IS NOT NULL
),
days AS (
    SELECT txn_day, count(*) AS txns, flatten(list(rules) FILTER (is_alert)) AS fired
    FROM {{payments}}
    GROUP BY ALL
),
nearby AS (
    SELECT rule_id, change_day, txn_day, txns, len([1 FOR id IN fired IF id = rule_id]) AS alerts
    FROM changes
    LEFT JOIN days ON txn_day BETWEEN change_day - 14 AND change_day + 14
)
SELECT rule_id, change_day,
    coalesce(sum(txns) FILTER (txn_day < change_day), 0)::BIGINT AS txns_before,
    coalesce(sum(txns) FILTER (txn_day > change_day), 0)::BIGINT AS txns_after,
    coalesce(sum(alerts) FILTER (txn_day < change_day), 0)::BIGINT AS alerts_before,
    coalesce(sum(alerts) FILTER (txn_day > change_day), 0)::BIGINT AS alerts_after,
    100 * alerts_before / nullif(txns_before, 0) AS rate_before,
    100 * alerts_after / nullif(txns_after, 0) AS rate_after
FROM nearby
GROUP BY rule_id, change_day

WITH daily AS (
    SELECT rule_id, txn_day, count(*) AS alerts
    FROM (SELECT unnest(rules) AS rule_id, txn_day FROM {{payments}} WHERE is_alert)
    GROUP BY ALL
),
baselines AS (
    SELECT this.*,
        coalesce(sum(earlier.alerts), 0) AS total,
        coalesce(sum(earlier.alerts * earlier.alerts), 0) AS squares
    FROM daily this
    LEFT JOIN daily earlier
        ON earlier.rule_id = this.rule_id AND this.txn_day - earlier.txn_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT rule_id, txn_day, alerts,
    total / 28 AS baseline_mean,
    sqrt((28 * squares - total * total) / (28 * 28)) AS baseline_sd
FROM baselines
WHERE txn_day >= (SELECT min(txn_day) + 28 FROM {{payments}})
    AND alerts >= 3
    AND 28 * alerts > total
    AND (28 * alerts - total) * (28 * alerts - total) > 9 * (28 * squares - total * total)

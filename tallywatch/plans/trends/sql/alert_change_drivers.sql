WITH alerted AS (
    SELECT week_start, client_id, rule_key, txn_type FROM {{eligible_payments}} WHERE is_alert
),
judged AS (
    SELECT week_start FROM alerted INTERSECT SELECT week_start + 7 FROM alerted
),
moves AS (
    SELECT j.week_start, dimension, driver,
        count(*) FILTER (a.week_start = j.week_start) AS alerts,
        count(*) FILTER (a.week_start < j.week_start) AS previous_alerts,
        alerts - previous_alerts AS delta
    FROM judged j
    JOIN (UNPIVOT alerted ON client_id, rule_key, txn_type INTO NAME dimension VALUE driver) a
        ON a.week_start BETWEEN j.week_start - 7 AND j.week_start
    GROUP BY j.week_start, dimension, driver
)
SELECT week_start, dimension, driver,
    (row_number() OVER (PARTITION BY week_start, dimension ORDER BY abs(delta) DESC, driver))::INT
        AS driver_rank,
    alerts, previous_alerts, delta
FROM moves
WHERE delta != 0
QUALIFY driver_rank <= 5

WITH ranked AS (
    SELECT week_start, rule_id, alerts,
        (row_number() OVER (PARTITION BY week_start ORDER BY alerts DESC, rule_id))::INT
            AS week_rank,
        100 * alerts / sum(alerts) OVER (PARTITION BY week_start) AS share_pct
    FROM {{rule_week_stats}}
)
SELECT this.*, coalesce(earlier.alerts, 0) AS previous_alerts, earlier.week_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.rule_id = this.rule_id AND earlier.week_start = this.week_start - 7
WHERE this.week_rank <= 25

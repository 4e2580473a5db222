WITH dated AS (
    SELECT * FROM {{tiered_payments}} WHERE txn_ts IS NOT NULL
),
grid AS (
    SELECT monday::DATE AS week_start, unnest(['ENT_T1', 'T24', 'OTH']) AS tier
    FROM (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS monday
        FROM dated
    )
),
series AS (
    SELECT week_start, tier,
        count(txn_ts) AS txns,
        count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts,
        100 * adj_alerts / nullif(txns, 0) AS rate
    FROM grid
    LEFT JOIN dated USING (week_start, tier)
    GROUP BY week_start, tier
)
SELECT *,
    rate - lag(rate) OVER recent AS change_pts,
    100 * sum(adj_alerts) OVER recent / nullif(sum(txns) OVER recent, 0) AS rolling_rate
FROM series
WINDOW recent AS (PARTITION BY tier ORDER BY week_start ROWS 3 PRECEDING)

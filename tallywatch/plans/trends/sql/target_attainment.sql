WITH weekly AS (
    SELECT week_start, audience,
        count(*) AS txns,
        count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts
    FROM {{tiered_payments}} p
    JOIN (
        VALUES ('overall', NULL), ('enterprise', 'ENT_T1'), ('sme', 'T24')
    ) a (audience, only_tier) ON tier = coalesce(only_tier, tier)
    WHERE txn_ts IS NOT NULL
    GROUP BY ALL
),
stated AS (
    SELECT *, json_extract(
        (SELECT try_cast(max(payload) AS JSON) FROM previous_snapshot WHERE section = 'targets'),
        '$.alertRate.' || audience
    ) AS goal
    FROM weekly
)
SELECT week_start, audience, txns, adj_alerts,
    100 * adj_alerts / txns AS rate,
    CASE WHEN json_type(goal) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN goal::DOUBLE END AS target,
    100 * adj_alerts <= target::VARCHAR::DECIMAL(24, 12) * txns AS on_target
FROM stated

WITH cells AS (
    SELECT seg_label, coalesce(band, 'ALL') AS band,
        count(*) AS txns,
        count(*) FILTER (is_alert) AS alerts,
        count(*) FILTER (is_rfi) AS rfis,
        count(*) FILTER (is_reject) AS rejects,
        count(*) FILTER (is_rfi OR is_reject) AS actioned
    FROM {{tiered_payments}} p
    JOIN (VALUES
        ('Enterprise', ['ENT']),
        ('Enterprise + T1 SME', ['ENT', 'T1']),
        ('T2-T4 SME', ['T24']),
        ('TOTAL', ['ENT', 'T1', 'T24', 'OTH'])
    ) covering (seg_label, tiers) ON detailed_tier IN tiers
    WHERE txn_day BETWEEN '2026-07-01' AND '2026-08-18'
    GROUP BY seg_label, ROLLUP (p.band)
)
SELECT * EXCLUDE (actioned),
    (200000 * alerts + txns) // (2 * txns) / 1000 AS alert_pct,
    (200000 * rfis + txns) // (2 * txns) / 1000 AS rfi_pct,
    (2000 * rfis + alerts) // nullif(2 * alerts, 0) / 10 AS alert_to_rfi,
    (2000 * rejects + rfis) // nullif(2 * rfis, 0) / 10 AS rfi_to_reject,
    (2000 * rejects + alerts) // nullif(2 * alerts, 0) / 10 AS alert_to_reject,
    (2000 * actioned + alerts) // nullif(2 * alerts, 0) / 10 AS alert_to_action
FROM cells

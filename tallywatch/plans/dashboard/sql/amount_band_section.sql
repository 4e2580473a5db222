SELECT seg_label, band,
    (row_number() OVER (ORDER BY
        list_position(['Enterprise', 'Enterprise + T1 SME', 'T2-T4 SME', 'TOTAL'], seg_label),
        list_position(['0-10k', '10k-100k', '100k-1m', '1m+', 'ALL'], band)
    ))::INT AS ordinal,
    'Jul–Aug 2026' AS period_label,
    txns, alerts, rfis, rejects, alert_pct, rfi_pct,
    coalesce(alert_to_rfi, 0) AS alert_to_rfi,
    coalesce(rfi_to_reject, 0) AS rfi_to_reject,
    coalesce(alert_to_reject, 0) AS alert_to_reject,
    coalesce(alert_to_action, 0) AS alert_to_action
FROM {{amount_band_funnel}}

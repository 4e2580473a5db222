SELECT period_start,
    (row_number() OVER (ORDER BY period_start))::INT AS ordinal,
    strftime(period_start, '%b %-d') AS period_label,
    overall,
    coalesce(sme, 0) AS sme,
    coalesce(enterprise, 0) AS enterprise,
    txns
FROM {{period_alert_trend}}

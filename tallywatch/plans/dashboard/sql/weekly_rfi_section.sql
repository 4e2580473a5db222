SELECT week_start, ordinal, week_label,
    everyone.alerts AS alerts,
    everyone.rfis AS rfis,
    coalesce(printf('%.1f', rfis / nullif(alerts, 0) * 100)::DOUBLE, 0) AS rfi_rate,
    rfis AS ops_rfis,
    coalesce(hits, 0)::BIGINT AS cv_hits
FROM {{wide_weeks}} w
LEFT JOIN (
    SELECT week_start, sum(cv_hits) AS hits FROM {{weekly_verification_hits}} GROUP BY ALL
) h USING (week_start)

WITH hits AS {{weekly_verification_hits}}
SELECT w.week_start, ordinal, week_label,
    coalesce(large.txns, 0) AS ent_txns,
    coalesce(large.alerts, 0) AS ent_alerts,
    coalesce(large.rfis, 0) AS ent_rfis,
    coalesce(large.rejects, 0) AS ent_rejects,
    coalesce(large.reject_amt, 0) AS ent_reject_amt,
    coalesce(small.txns, 0) AS sme_txns,
    coalesce(small.alerts, 0) AS sme_alerts,
    coalesce(small.rfis, 0) AS sme_rfis,
    coalesce(small.rejects, 0) AS sme_rejects,
    coalesce(small.reject_amt, 0) AS sme_reject_amt,
    ent_rfis AS ent_ops_rfis,
    coalesce(ent.cv_hits, 0) AS ent_cv_hits,
    sme_rfis AS sme_ops_rfis,
    coalesce(sme.cv_hits, 0) AS sme_cv_hits
FROM {{wide_weeks}} w
LEFT JOIN hits ent ON ent.week_start = w.week_start AND ent.segment = 'ENT_T1'
LEFT JOIN hits sme ON sme.week_start = w.week_start AND sme.segment = 'T24'

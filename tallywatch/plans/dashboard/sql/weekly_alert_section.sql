-- printf rounds the binary value, as the dashboard does.
SELECT week_start, ordinal, week_label,
    printf('%.3f', everyone.adj_alerts / everyone.txns * 100)::DOUBLE AS overall,
    coalesce(printf('%.3f', large.adj_alerts / large.txns * 100)::DOUBLE, 0) AS enterprise,
    coalesce(printf('%.3f', small.adj_alerts / small.txns * 100)::DOUBLE, 0) AS sme,
    everyone.txns AS txns,
    everyone.adj_alerts AS alerts,
    everyone.rejects AS rejects,
    everyone.reject_amt AS reject_amt
FROM {{wide_weeks}}

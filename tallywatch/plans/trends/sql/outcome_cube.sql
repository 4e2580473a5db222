SELECT coalesce(p.txn_month, 'ALL') AS txn_month,
    coalesce(p.detailed_tier, 'ALL') AS tier,
    coalesce(p.band, 'ALL') AS band,
    coalesce(p.txn_type, 'ALL') AS txn_type,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(DISTINCT client_id) AS clients,
    sum(amount_usd)::DECIMAL(28, 4) AS amount_usd
FROM (SELECT *, strftime(txn_ts, '%Y-%m') AS txn_month FROM {{tiered_payments}}) p
WHERE txn_ts IS NOT NULL
GROUP BY CUBE (p.txn_month, p.detailed_tier, p.band, p.txn_type)
HAVING count(*) > 0

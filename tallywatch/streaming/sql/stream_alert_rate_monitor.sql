SELECT time_bucket(INTERVAL 6 HOUR, txn_ts) - to_hours(hours_back) AS window_start, txn_type,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_reject) AS rejects,
    100 * alerts / txns AS alert_pct,
    txns >= 20 AND 10 * alerts > txns AS breach
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {{payments}})
WHERE txn_ts IS NOT NULL AND txn_type IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')
GROUP BY 1, 2

-- The rows of alert_volume_forecast, without the forecast.
WITH days AS (
    SELECT unnest(['DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT']) AS txn_type,
        DATE '2026-07-22' + n::INT AS txn_day
    FROM range(28) ahead (n)
)
SELECT d.txn_type, d.txn_day,
    count(*) FILTER (p.txn_day = d.txn_day) AS actual,
    count(*) FILTER (p.txn_day BETWEEN '2026-06-24' AND '2026-07-21') / 28 AS flat_baseline
FROM days d
LEFT JOIN {{eligible_payments}} p ON p.txn_type = d.txn_type AND is_alert
GROUP BY d.txn_type, d.txn_day

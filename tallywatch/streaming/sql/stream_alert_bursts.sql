WITH alerted AS (
    SELECT *,
        txn_ts > lag(txn_ts) OVER (PARTITION BY client_id ORDER BY txn_ts) + INTERVAL 24 HOUR
            AS is_new
    FROM {{payments}}
    WHERE is_alert AND client_id IS NOT NULL AND txn_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY client_id ORDER BY txn_ts) AS burst
    FROM alerted
)
SELECT client_id,
    min(txn_ts) AS first_alert,
    max(txn_ts) AS last_alert,
    count(*) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    coalesce(sum(amount_usd), 0)::DECIMAL(28, 4) AS amount_usd
FROM numbered
GROUP BY client_id, burst

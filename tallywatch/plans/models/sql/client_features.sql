-- The rows of client_behaviour_clusters, without their clusters.
SELECT client_id,
    ln(count(*)) AS log_txns,
    avg(ln(1 + abs(amount_usd))) AS log_amount,
    avg((txn_type = 'DEPOSIT')::INT) AS deposit_share,
    avg((is_alert IS TRUE)::INT) AS alert_share
FROM {{eligible_payments}}
WHERE client_id IS NOT NULL
GROUP BY ALL

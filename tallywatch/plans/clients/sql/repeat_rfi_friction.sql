WITH requests AS (
    SELECT client_id, min(txn_ts) AS asked_at,
        lag(asked_at) OVER (PARTITION BY client_id ORDER BY asked_at, txn_id) AS asked_before,
        asked_before >= asked_at - INTERVAL 720 HOUR AS is_repeat
    FROM {{payments}}
    WHERE is_rfi AND txn_id IS NOT NULL AND client_id IS NOT NULL AND txn_ts IS NOT NULL
    GROUP BY client_id, txn_id
)
SELECT date_trunc('week', asked_at)::DATE AS week_start,
    count(*) AS requests,
    count(*) FILTER (asked_before IS NULL) AS first_requests,
    count(*) FILTER (is_repeat) AS repeats,
    count(DISTINCT client_id) AS clients,
    count(DISTINCT client_id) FILTER (is_repeat) AS repeat_clients
FROM requests
GROUP BY ALL

-- What approx_rolling_clients estimates.
WITH known AS (
    SELECT txn_day, client_id, is_alert FROM {{payments}} WHERE client_id IS NOT NULL
)
SELECT last_day,
    count(*) AS txns,
    count(DISTINCT client_id) AS active_clients,
    count(DISTINCT client_id) FILTER (is_alert) AS alerted_clients
FROM (SELECT DISTINCT txn_day AS last_day FROM known) days
JOIN known ON txn_day BETWEEN last_day - 27 AND last_day
GROUP BY last_day

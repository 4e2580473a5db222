WITH RECURSIVE links AS {{client_links}},
reach AS (
    SELECT client_id, client_id AS member FROM screened_txns WHERE client_id IS NOT NULL
    UNION
    SELECT neighbour, member FROM reach JOIN links USING (client_id)
),
members AS (
    SELECT client_id, min(member) AS group_id FROM reach GROUP BY ALL
),
totals AS (
    SELECT group_id,
        count(DISTINCT client_id) AS group_clients,
        count(*) FILTER (is_alert) AS group_alerts,
        count(*) FILTER (fraud_flag = 1) AS group_frauds
    FROM members
    JOIN screened_txns USING (client_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_id)

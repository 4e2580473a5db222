WITH RECURSIVE links AS {{client_links}},
reached (client_id, hops, nearest_fraud_client) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM screened_txns
    WHERE fraud_flag = 1 AND client_id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraud_client)
    FROM reached
    JOIN links USING (client_id)
    WHERE neighbour NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached

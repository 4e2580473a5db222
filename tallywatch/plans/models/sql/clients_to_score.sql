-- The rows of client_tier_inference, without their scores.
SELECT client_id, coalesce(tier, 'OTH') AS tier, count(*) AS txns
FROM screened_txns
LEFT JOIN {{client_tiers}} c USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY ALL

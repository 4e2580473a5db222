-- Eligible payments with their client's tiers.
SELECT p.*, coalesce(c.tier, 'OTH') AS tier, coalesce(c.detailed_tier, 'OTH') AS detailed_tier
FROM {{eligible_payments}} p
LEFT JOIN {{client_tiers}} c USING (client_id)

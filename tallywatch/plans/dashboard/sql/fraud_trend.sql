-- Amounts are scaled to whole numbers, so that rates are rounded from the exact ratio.
WITH audiences AS (
    SELECT week_start, tier,
        (coalesce(sum(amount_usd) FILTER (is_fraud), 0) * 10000)::HUGEINT AS part,
        nullif((sum(amount_usd) * 10000)::HUGEINT, 0) AS whole,
        sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 10000
            AS rate
    FROM {{tiered_payments}}
    WHERE txn_day BETWEEN '2026-01-01' AND '2026-08-18'
    GROUP BY week_start, ROLLUP (tier)
)
SELECT week_start,
    max(rate) FILTER (tier IS NULL) AS fraud_rate,
    max(rate) FILTER (tier = 'ENT_T1') AS ent_fraud_rate,
    max(rate) FILTER (tier = 'T24') AS sme_fraud_rate
FROM audiences
GROUP BY ALL

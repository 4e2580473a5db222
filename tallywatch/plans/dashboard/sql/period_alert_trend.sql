-- Rates are rounded half up in whole thousandths of a percent.
WITH audiences AS (
    SELECT period_start, tier, count(*) AS txns,
        (200000 * count(*) FILTER (is_alert AND NOT is_reject) + txns) // (2 * txns) / 1000 AS rate
    FROM {{tiered_payments}}
    WHERE txn_day BETWEEN '2025-12-01' AND '2026-08-18'
    GROUP BY period_start, ROLLUP (tier)
)
SELECT period_start,
    max(txns) AS txns,
    max(rate) FILTER (tier IS NULL) AS overall,
    max(rate) FILTER (tier = 'ENT_T1') AS enterprise,
    max(rate) FILTER (tier = 'T24') AS sme
FROM audiences
GROUP BY ALL

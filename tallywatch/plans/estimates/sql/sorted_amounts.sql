-- The groups whose percentiles approx_amount_percentiles estimates.
SELECT tier, is_alert IS TRUE AS alerted, list_sort(list(amount_usd)) AS amounts
FROM {{tiered_payments}}
GROUP BY ALL

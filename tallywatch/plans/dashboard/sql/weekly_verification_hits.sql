SELECT week_start, coalesce(tier, 'OTH') AS segment, count(DISTINCT txn_id) AS cv_hits
FROM {{payments}} p
JOIN {{verification_hits}} h USING (txn_id)
LEFT JOIN {{client_tiers}} c USING (client_id)
WHERE txn_day BETWEEN '2026-05-25' AND '2026-08-18'
    AND txn_type IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')
GROUP BY ALL

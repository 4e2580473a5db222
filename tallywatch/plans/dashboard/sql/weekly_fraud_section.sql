SELECT week_start, ordinal, week_label,
    everyone.fraud_amt AS fraud_amt,
    coalesce(large.fraud_amt, 0) AS ent_fraud_amt,
    coalesce(small.fraud_amt, 0) AS sme_fraud_amt,
    everyone.total_amt AS deposit_usd,
    coalesce(large.total_amt, 0) AS ent_deposit_usd,
    coalesce(small.total_amt, 0) AS sme_deposit_usd,
    coalesce(printf('%.4f', fraud_amt / nullif(deposit_usd, 0) * 100)::DOUBLE, 0) AS fraud_rate,
    coalesce(printf('%.4f', ent_fraud_amt / nullif(ent_deposit_usd, 0) * 100)::DOUBLE, 0)
        AS ent_fraud_rate,
    coalesce(printf('%.4f', sme_fraud_amt / nullif(sme_deposit_usd, 0) * 100)::DOUBLE, 0)
        AS sme_fraud_rate
FROM {{wide_weeks}}

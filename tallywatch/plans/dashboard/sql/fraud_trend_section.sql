SELECT week_start,
    (row_number() OVER (ORDER BY week_start))::INT AS ordinal,
    strftime(week_start, '%b %-d') AS week_label,
    coalesce(fraud_rate, 0) AS fraud_rate,
    coalesce(ent_fraud_rate, 0) AS ent_fraud_rate,
    coalesce(sme_fraud_rate, 0) AS sme_fraud_rate
FROM {{fraud_trend}}

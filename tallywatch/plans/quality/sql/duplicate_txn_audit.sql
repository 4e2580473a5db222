SELECT txn_id,
    count(*) AS row_count,
    count(DISTINCT (txn_ts, txn_type, account_id, client_id, amount_usd, is_alert, is_rfi,
                    is_reject, fraud_flag, rule_key, rule_name)) AS variants,
    CASE WHEN variants > 1 THEN 'conflict'
         WHEN count(DISTINCT [loaded_at]) > 1 THEN 'reload'
         ELSE 'copy' END AS kind,
    count(DISTINCT week_start) AS week_count,
    count(DISTINCT client_id) AS client_count,
    count(*) FILTER (is_alert) AS alerts,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded
FROM {{payments}}
WHERE txn_id IS NOT NULL
GROUP BY txn_id
HAVING count(*) > 1

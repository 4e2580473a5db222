WITH judged AS (
    SELECT *,
        CASE
            WHEN txn_ts IS NULL THEN 'no_time'
            WHEN coalesce(txn_type, '') NOT IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')
                THEN 'other_type'
            WHEN account_id IS NULL AND (SELECT count(account_id) FROM excluded_accounts) > 0
                THEN 'no_account'
            WHEN account_id IN (SELECT account_id FROM excluded_accounts) THEN 'test_account'
            WHEN amount_usd IS NULL THEN 'no_amount'
            ELSE 'eligible'
        END AS reason
    FROM {{payments}}
)
SELECT week_start, reason,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_fraud) AS fraud_txns,
    coalesce(sum(amount_usd), 0)::DECIMAL(28, 4) AS amount_usd
FROM judged
GROUP BY ALL

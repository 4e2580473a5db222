WITH both_tables AS (
    SELECT *, 'old' AS side FROM {{payments}}
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM {{txn_corrections_merge}}
),
figures AS (
    SELECT date_trunc('week', txn_ts)::DATE AS week_start, client_id, side,
        count(*) AS txns,
        count(*) FILTER (is_rfi) AS rfis,
        count(*) FILTER (is_reject) AS rejects,
        count(*) FILTER (fraud_flag = 1) AS fraud_txns,
        sum(amount_usd)::DECIMAL(28, 4) AS amount_usd
    FROM both_tables
    WHERE txn_ts IS NOT NULL AND client_id IS NOT NULL AND amount_usd IS NOT NULL
        AND txn_type IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')
        AND account_id != ALL (FROM excluded_accounts WHERE account_id IS NOT NULL)
    GROUP BY ALL
)
SELECT *
FROM figures
QUALIFY count(*) OVER (
    PARTITION BY week_start, client_id, txns, rfis, rejects, fraud_txns, amount_usd
) = 1

-- The payments that reports count.
SELECT *
FROM {{payments}}
WHERE amount_usd IS NOT NULL
    AND txn_type IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')
    AND account_id NOT IN (SELECT account_id FROM excluded_accounts WHERE account_id IS NOT NULL)

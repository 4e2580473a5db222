-- Every ordered pair of different clients that share an account other than a test account.
WITH uses AS (
    SELECT DISTINCT client_id, account_id
    FROM screened_txns
    ANTI JOIN excluded_accounts USING (account_id)
)
SELECT DISTINCT a.client_id, b.client_id AS neighbour
FROM uses a
JOIN uses b ON a.account_id = b.account_id AND a.client_id != b.client_id

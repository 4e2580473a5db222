-- Per payment id, its rows and earliest time in each of the two tables.
SELECT *
FROM (SELECT txn_id, count(*) AS txn_rows, min(txn_ts) AS txn_ts FROM {{payments}} GROUP BY ALL) p
FULL JOIN (
    SELECT txn_id, count(*) AS evaluations, min(eval_ts) AS eval_ts
    FROM {{parsed_evaluations}}
    GROUP BY ALL
) e USING (txn_id)
WHERE txn_id IS NOT NULL

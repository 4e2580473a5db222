-- Each hit takes the best outcome that any row of its payment allows.
WITH hits AS (
    SELECT row_number() OVER () AS hit, txn_id, date_trunc('week', eval_ts)::DATE AS week_start
    FROM {{verification_hits}}
),
graded AS (
    SELECT hit, h.txn_id, h.week_start,
        max(CASE
            WHEN h.txn_id IS NULL THEN 1
            WHEN p.txn_id IS NULL THEN 2
            WHEN (txn_day BETWEEN '2026-05-25' AND '2026-08-18') IS NOT TRUE THEN 3
            WHEN (txn_type IN ('DEPOSIT', 'PAYMENT', 'DIRECT_DEBIT')) IS NOT TRUE THEN 4
            WHEN p.week_start != h.week_start THEN 5
            ELSE 6
        END) AS grade
    FROM hits h
    LEFT JOIN {{payments}} p ON p.txn_id = h.txn_id
    GROUP BY ALL
)
SELECT week_start,
    ['no_txn_id', 'unknown_txn', 'out_of_range', 'other_type', 'other_week', 'same_week'][grade]
        AS outcome,
    count(*) AS hits,
    count(DISTINCT txn_id) AS txns
FROM graded
GROUP BY ALL

WITH members AS (
    SELECT rule_id, txn_id, count(*) OVER (PARTITION BY rule_id) AS txns
    FROM (SELECT DISTINCT rule_id, txn_id FROM {{rule_hits}} WHERE txn_id IS NOT NULL)
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.txns AS txns_a, b.txns AS txns_b,
    count(*) AS txns_both,
    count(*) / (a.txns + b.txns - count(*)) AS jaccard,
    count(*) / least(a.txns, b.txns) AS containment
FROM members a
JOIN members b ON a.txn_id = b.txn_id AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.txns, b.txns

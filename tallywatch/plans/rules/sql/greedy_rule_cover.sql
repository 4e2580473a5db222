WITH RECURSIVE catches AS (
    SELECT rule_id, list(DISTINCT txn_id) AS ids
    FROM (SELECT txn_id, unnest(rules) AS rule_id FROM {{payments}} WHERE is_alert AND is_fraud)
    WHERE txn_id IS NOT NULL
    GROUP BY ALL
),
picks AS (
    SELECT 0 AS pick, '' AS rule_id, 0::BIGINT AS rule_frauds, 0::BIGINT AS new_frauds,
        []::VARCHAR[] AS caught
    UNION ALL
    SELECT * FROM (
        SELECT pick + 1, c.rule_id, len(ids),
            len(list_distinct(caught || ids)) - len(caught) AS gain,
            list_distinct(caught || ids)
        FROM picks
        JOIN catches c ON pick < 25
        QUALIFY row_number() OVER (ORDER BY gain DESC, c.rule_id) = 1
    )
    WHERE gain > 0
)
SELECT pick, rule_id, rule_frauds, new_frauds,
    len(caught) AS covered_frauds,
    100 * len(caught) / (SELECT len(list_distinct(flatten(list(ids)))) FROM catches) AS covered_pct
FROM picks
WHERE pick > 0

-- Every subset of up to four rules is listed for every basket, without pruning.
WITH RECURSIVE baskets AS (
    SELECT rules FROM {{payments}} WHERE is_alert AND len(rules) > 0
),
singles AS (
    SELECT rule_id, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM (SELECT unnest(rules) AS rule_id FROM baskets)
    GROUP BY rule_id
),
subsets AS (
    SELECT rules, []::VARCHAR[] AS chosen, 1::DOUBLE AS chance FROM baskets
    UNION ALL
    SELECT rules, list_append(chosen, rule_id), chance * support
    FROM (SELECT *, unnest(rules) AS rule_id FROM subsets WHERE len(chosen) < 4)
    JOIN singles USING (rule_id)
    WHERE rule_id > coalesce(chosen[-1], '')
)
SELECT array_to_string(chosen, ',') AS rule_set, len(chosen)::INT AS set_size,
    count(*) AS alerts,
    count(*) / (SELECT count(*) FROM baskets) AS support,
    count(*) / (SELECT count(*) FROM baskets) / max(chance) AS lift
FROM subsets
WHERE len(chosen) >= 2
GROUP BY chosen
HAVING count(*) >= 3 AND 500 * count(*) >= (SELECT count(*) FROM baskets)

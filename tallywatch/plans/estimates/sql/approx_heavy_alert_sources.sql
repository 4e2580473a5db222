-- The job's second pass is exact, so its result can be stated in full.
SELECT client_id, rule_id,
    count(*) AS approx_alerts,
    (sum(count(*)) OVER ())::BIGINT AS total_occurrences
FROM (SELECT client_id, unnest(rules) AS rule_id FROM {{payments}} WHERE is_alert)
WHERE client_id IS NOT NULL
GROUP BY client_id, rule_id
QUALIFY 2000 * approx_alerts >= total_occurrences

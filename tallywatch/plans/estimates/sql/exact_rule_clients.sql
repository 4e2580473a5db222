-- What approx_rule_clients estimates.
SELECT rule_id, coalesce(week_start::VARCHAR, 'ALL') AS period,
    count(*) AS alerts,
    count(DISTINCT client_id) AS clients
FROM (SELECT *, unnest(rules) AS rule_id FROM {{payments}})
WHERE is_alert AND txn_ts IS NOT NULL
GROUP BY rule_id, ROLLUP (week_start)

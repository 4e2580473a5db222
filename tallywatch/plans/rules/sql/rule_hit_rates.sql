SELECT date_trunc('week', eval_ts)::DATE AS week_start,
    coalesce(rule_id, outer_rule_id) AS rule_id,
    count(*) AS checks,
    count(*) FILTER (NOT message_ok) AS failures,
    count(*) FILTER (is_hit) AS hits,
    count(DISTINCT txn_id) FILTER (is_hit) AS hit_txns,
    100 * hits / nullif(checks - failures, 0) AS hit_pct,
    100 * failures / checks AS failure_pct
FROM {{rule_results_flat}}
WHERE eval_ts IS NOT NULL AND coalesce(rule_id, outer_rule_id) IS NOT NULL
GROUP BY 1, 2

WITH payloads AS (
    SELECT eval_ts::DATE AS eval_day,
        count(*) AS evaluations,
        count(*) FILTER (body IS NULL) AS unreadable,
        count(body) FILTER (txn_id IS NULL) AS no_txn_id,
        count(body) FILTER (len(elements) = 0) AS no_results,
        sum(try_cast(trunc(try_cast(body ->> 'elapsedMs' AS DOUBLE)) AS BIGINT)) AS elapsed_ms
    FROM {{parsed_evaluations}}
    GROUP BY ALL
),
results AS (
    SELECT eval_ts::DATE AS eval_day,
        count(*) AS result_count,
        count(*) FILTER (NOT message_ok) AS bad_messages,
        count(*) FILTER (is_hit) AS hits
    FROM {{rule_results_flat}}
    GROUP BY ALL
)
SELECT p.eval_day, evaluations, unreadable, no_txn_id, no_results,
    coalesce(result_count, 0) AS result_count,
    coalesce(bad_messages, 0) AS bad_messages,
    coalesce(hits, 0) AS hits,
    coalesce(elapsed_ms, 0)::BIGINT AS elapsed_ms
FROM payloads p
LEFT JOIN results r ON p.eval_day IS NOT DISTINCT FROM r.eval_day

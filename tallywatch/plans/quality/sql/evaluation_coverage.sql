SELECT date_trunc('week', if(txn_rows IS NULL, eval_ts, txn_ts))::DATE AS week_start,
    CASE WHEN txn_rows IS NULL THEN 'unknown_txn'
         WHEN evaluations IS NULL THEN 'not_evaluated'
         ELSE 'evaluated' END AS coverage,
    count(*) AS ids,
    coalesce(sum(txn_rows), 0)::BIGINT AS txn_rows,
    coalesce(sum(evaluations), 0)::BIGINT AS evaluations,
    coalesce(max(evaluations), 0) AS max_evaluations
FROM {{id_sightings}}
GROUP BY ALL

WITH weeks AS (
    SELECT date_trunc('week', txn_ts)::DATE AS week_start,
        count(*) AS txns,
        list_sort(list(floor((epoch_us(eval_ts) - epoch_us(txn_ts)) / 1000)::BIGINT)) AS delays
    FROM {{id_sightings}}
    WHERE txn_ts IS NOT NULL AND eval_ts IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, txns,
    len([delay FOR delay IN delays IF delay < 0]) AS early,
    delays[ceil(0.5 * txns)::BIGINT] AS p50_ms,
    delays[ceil(0.95 * txns)::BIGINT] AS p95_ms,
    delays[ceil(0.99 * txns)::BIGINT] AS p99_ms,
    delays[txns] AS max_ms
FROM weeks

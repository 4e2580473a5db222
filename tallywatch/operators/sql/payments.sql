-- Screened payments with times in UTC and their usual derived columns.
SELECT *,
    txn_ts::DATE AS txn_day,
    date_trunc('week', txn_ts)::DATE AS week_start,
    time_bucket(INTERVAL 28 DAY, txn_ts::DATE, DATE '2025-12-01') AS period_start,
    CASE
        WHEN amount_usd < 10000 THEN '0-10k'
        WHEN amount_usd < 100000 THEN '10k-100k'
        WHEN amount_usd < 1000000 THEN '100k-1m'
        WHEN amount_usd IS NOT NULL THEN '1m+'
    END AS band,
    coalesce(fraud_flag = 1, false) AS is_fraud,
    list_distinct([trim(piece, ' ') FOR piece IN string_split(coalesce(rule_key, ''), ',')
                   IF trim(piece, ' ') != '']) AS rules
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(txn_ts)) AS txn_ts,
        make_timestamp(epoch_us(loaded_at)) AS loaded_at
    )
    FROM screened_txns
)

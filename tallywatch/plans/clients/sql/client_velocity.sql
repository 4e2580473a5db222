SELECT txn_id, client_id, txn_ts,
    count(*) OVER last_day AS txns_24h,
    coalesce(sum(amount_usd) OVER last_day, 0)::DECIMAL(28, 4) AS amount_24h,
    count(*) FILTER (is_alert) OVER last_week AS alerts_7d,
    max(txn_ts) OVER all_before AS previous_ts
FROM {{payments}}
WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL
WINDOW
    by_time AS (PARTITION BY client_id ORDER BY epoch_us(txn_ts)),
    last_day AS (by_time RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
    last_week AS (by_time RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
    all_before AS (by_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

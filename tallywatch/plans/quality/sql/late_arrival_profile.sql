WITH arrivals AS (
    SELECT *, floor((epoch_us(loaded_at) - epoch_us(txn_ts)) / 1000000)::BIGINT AS seconds_late
    FROM {{payments}}
    WHERE txn_ts IS NOT NULL AND loaded_at IS NOT NULL
)
SELECT week_start,
    count(*) AS txns,
    count(*) FILTER (seconds_late > 3600) AS over_hour,
    count(*) FILTER (seconds_late > 86400) AS over_day,
    count(*) FILTER (seconds_late > 604800) AS over_week,
    count(*) FILTER (loaded_at >= week_start + 7) AS after_close,
    count(*) FILTER (loaded_at >= week_start + 7 AND is_alert) AS alerts_after_close,
    max(seconds_late) AS max_lag_seconds
FROM arrivals
GROUP BY ALL

SELECT as_of, week_start,
    count(*) AS txns,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_rfi) AS rfis,
    count(*) FILTER (is_reject) AS rejects,
    count(*) FILTER (is_alert AND NOT is_reject) AS adj_alerts,
    round(sum(amount_usd))::BIGINT AS total_amt
FROM (SELECT DATE '2026-02-09' + 7 * n::INT AS as_of FROM range(28) weeks (n)) mondays
JOIN {{eligible_payments}} p ON txn_day >= as_of - 84 AND txn_day < as_of
WHERE loaded_at IS NULL OR loaded_at < as_of
GROUP BY ALL

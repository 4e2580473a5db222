SELECT client_id,
    count(*) AS alerts,
    row_number() OVER ranking AS client_rank,
    (sum(count(*)) OVER ranking)::BIGINT AS cumulative_alerts,
    100 * cumulative_alerts / sum(count(*)) OVER () AS cumulative_pct,
    cumulative_alerts - alerts < 0.8 * (sum(count(*)) OVER ())::BIGINT AS in_top_80
FROM {{eligible_payments}}
WHERE is_alert AND client_id IS NOT NULL
GROUP BY client_id
WINDOW ranking AS (ORDER BY count(*) DESC, client_id)

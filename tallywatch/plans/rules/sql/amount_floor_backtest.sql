WITH trials AS (
    SELECT *, amount_usd < floor_usd AS is_below, is_below AND is_sole AS is_saved
    FROM (SELECT *, unnest([100, 1000, 10000, 100000]) AS floor_usd FROM {{eligible_rule_alerts}})
)
SELECT rule_id, floor_usd,
    count(*) AS alerts,
    count(*) FILTER (is_below) AS below_floor,
    count(*) FILTER (is_saved) AS alerts_saved,
    count(*) FILTER (is_saved AND is_reject) AS rejects_lost,
    count(*) FILTER (is_saved AND is_fraud) AS frauds_lost,
    coalesce(sum(amount_usd) FILTER (is_saved AND is_fraud), 0)::DECIMAL(28, 4) AS fraud_amt_lost
FROM trials
GROUP BY ALL

WITH weeks AS (
    SELECT client_id, week_start, tier,
        count(*) AS txns,
        sum(amount_usd)::DECIMAL(28, 4) AS amount_usd,
        ln(count(*)) AS volume,
        avg(ln(1 + abs(amount_usd))) AS amount,
        avg((txn_type = 'DEPOSIT')::INT) AS deposits,
        avg((txn_type = 'PAYMENT')::INT) AS payments,
        avg((txn_type = 'DIRECT_DEBIT')::INT) AS debits
    FROM {{tiered_payments}}
    WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL
    GROUP BY client_id, week_start, tier
),
features AS (
    SELECT *,
        if(feature IN ('volume', 'amount'), feature, 'mix') AS aspect,
        CASE aspect
            WHEN 'volume' THEN 0.1 + 0.25 / txns
            WHEN 'amount' THEN 0.1 + 2 / txns
            ELSE 0.01 + 0.25 / txns
        END AS allowance,
        count(*) OVER own AS history_weeks,
        (x - avg(x) OVER own) / sqrt(var_pop(x) OVER own + allowance) AS own_z,
        (x - avg(x) OVER peers) / sqrt(var_pop(x) OVER peers + allowance) AS peer_z
    FROM (UNPIVOT weeks ON volume, amount, deposits, payments, debits INTO NAME feature VALUE x)
    WINDOW
        own AS (PARTITION BY feature, client_id ORDER BY week_start
                RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
        peers AS (PARTITION BY feature, tier ORDER BY week_start
                  RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
aspects AS (
    SELECT client_id, week_start, tier, txns, amount_usd, history_weeks, aspect,
        if(aspect = 'mix', sqrt(avg(own_z ** 2)), avg(own_z)) AS own,
        if(aspect = 'mix', sqrt(avg(peer_z ** 2)), avg(peer_z)) AS peer,
        (history_weeks * coalesce(own, 0) ** 2 + 2 * coalesce(peer, 0) ** 2) / (history_weeks + 2)
            AS surprise
    FROM features
    GROUP BY client_id, week_start, tier, txns, amount_usd, history_weeks, aspect
)
SELECT client_id, week_start, tier, txns, amount_usd, history_weeks,
    max(own) FILTER (aspect = 'volume') AS own_volume_z,
    max(own) FILTER (aspect = 'amount') AS own_amount_z,
    max(own) FILTER (aspect = 'mix') AS own_mix_z,
    max(peer) FILTER (aspect = 'volume') AS peer_volume_z,
    max(peer) FILTER (aspect = 'amount') AS peer_amount_z,
    max(peer) FILTER (aspect = 'mix') AS peer_mix_z,
    sqrt(avg(surprise)) AS score,
    arg_max(aspect, surprise) FILTER (surprise > 0) AS main_factor,
    sqrt(avg(surprise)) >= 2 AS is_anomaly
FROM aspects
GROUP BY ALL

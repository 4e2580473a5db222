WITH RECURSIVE trims AS (
    SELECT client_id, count(*) AS txns, list(amount_usd) AS amounts, 0 AS rounds
    FROM screened_txns
    WHERE client_id IS NOT NULL AND amount_usd > 0
    GROUP BY client_id
    HAVING count(*) >= 20
    UNION ALL
    SELECT client_id, txns, usual, rounds + 1
    FROM (
        SELECT *,
            [one FOR one IN amounts IF abs(ln(one) - mean) <= (3 + 1e-9) * deviation] AS usual
        FROM (
            SELECT *,
                list_avg([ln(amount) FOR amount IN amounts]) AS mean,
                list_stddev_samp([ln(amount) FOR amount IN amounts]) AS deviation
            FROM trims
            WHERE list_min(amounts) < list_max(amounts)
        )
    )
    WHERE len(usual) < len(amounts)
)
SELECT DISTINCT ON (client_id) client_id, txns,
    len(amounts) AS kept,
    list_avg([ln(amount) FOR amount IN amounts]) AS log_mean,
    list_stddev_samp([ln(amount) FOR amount IN amounts]) AS log_sd,
    list_min(amounts) AS usual_min,
    list_max(amounts) AS usual_max,
    rounds
FROM trims
ORDER BY rounds DESC

WITH mapped AS (
    SELECT *,
        CASE
            WHEN contains(segment, 'Enterprise') THEN 'ENT'
            WHEN segment = 'T1 SME' THEN 'T1'
            WHEN segment IN ('T2 SME', 'T3 SME', 'T4 SME') THEN 'T24'
            WHEN segment IS NOT NULL THEN 'OTH'
        END AS own_tier
    FROM client_segments
    WHERE client_id IS NOT NULL
)
SELECT client_id,
    max(segment) AS segment,
    coalesce(arg_max(own_tier, segment), 'OTH') AS detailed_tier,
    if(detailed_tier IN ('ENT', 'T1'), 'ENT_T1', detailed_tier) AS tier,
    count(*) AS records,
    count(DISTINCT own_tier) > 1 AS tiers_disagree
FROM mapped
GROUP BY client_id

WITH bands AS (
    SELECT week_start, listed AS band,
        count(*) FILTER (p.band = listed) AS txns,
        count(*) FILTER (p.band = listed AND is_alert) AS alerts,
        txns / count(*) AS weight,
        coalesce(100 * alerts / nullif(txns, 0), 0) AS rate
    FROM (
        SELECT *, unnest(['0-10k', '10k-100k', '100k-1m', '1m+']) AS listed
        FROM {{eligible_payments}}
    ) p
    GROUP BY week_start, listed
)
SELECT this.week_start, this.band, this.txns, this.alerts,
    (this.weight - earlier.weight) * earlier.rate AS mix_effect,
    this.weight * (this.rate - earlier.rate) AS rate_effect
FROM bands this
JOIN bands earlier ON earlier.band = this.band AND earlier.week_start = this.week_start - 7

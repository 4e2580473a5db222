WITH computed AS (
    SELECT unnest([
        'monthlyTrend', 'weeklyAlert', 'weeklySegment', 'weeklyRfi', 'fraudTrendFull',
        'amountBand', 'topRulesByWeek'
    ]) AS section
)
SELECT section,
    count(entry) AS entries,
    min(coalesce(entry ->> 'week_start', entry ->> 'period_start'))::DATE AS first_start,
    max(coalesce(entry ->> 'week_start', entry ->> 'period_start'))::DATE AS last_start,
    count(DISTINCT entry ->> 'rule_id') AS rules
FROM computed
LEFT JOIN {{section_rows}} r USING (section)
GROUP BY ALL

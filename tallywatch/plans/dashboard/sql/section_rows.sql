-- Every row of every computed section, as a JSON object.
SELECT 'monthlyTrend' AS section, to_json(s) AS entry FROM {{period_trend_section}} s
UNION ALL SELECT 'weeklyAlert', to_json(s) FROM {{weekly_alert_section}} s
UNION ALL SELECT 'weeklySegment', to_json(s) FROM {{weekly_segment_section}} s
UNION ALL SELECT 'weeklyRfi', to_json(s) FROM {{weekly_rfi_section}} s
UNION ALL SELECT 'fraudTrendFull', to_json(s) FROM {{fraud_trend_section}} s
UNION ALL SELECT 'amountBand', to_json(s) FROM {{amount_band_section}} s
UNION ALL SELECT 'topRulesByWeek', to_json(s) FROM {{top_rules_section}} s

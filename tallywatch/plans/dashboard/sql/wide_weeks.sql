-- The core report with one row per week and a struct per segment.
SELECT week_start,
    (row_number() OVER (ORDER BY week_start))::INT AS ordinal,
    strftime(week_start, '%b %-d') AS week_label,
    any_value(core) FILTER (segment = 'ALL') AS everyone,
    any_value(core) FILTER (segment = 'ENT_T1') AS large,
    any_value(core) FILTER (segment = 'T24') AS small
FROM {{weekly_core}} core
GROUP BY week_start

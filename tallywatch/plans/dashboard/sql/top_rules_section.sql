SELECT week_start, rule_id,
    (row_number() OVER (ORDER BY week_start, alerts DESC, rule_id))::INT AS ordinal,
    strftime(week_start, '%b %-d') AS week_label,
    rule_name, alerts, rfis, rejects, clients,
    is_cv = 1 AS cv
FROM {{top_rules}}

-- One row per eligible alert and single rule that it names.
SELECT *, unnest(rules) AS rule_id, len(rules) = 1 AS is_sole
FROM {{eligible_payments}}
WHERE is_alert

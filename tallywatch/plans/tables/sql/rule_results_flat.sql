WITH results AS (
    SELECT eval_ts, txn_id, generate_subscripts(elements, 1) AS slot, unnest(elements) AS element
    FROM {{parsed_evaluations}}
),
messages AS (
    SELECT *, try_cast(element ->> 'errMessage' AS JSON) AS message FROM results
)
SELECT eval_ts, txn_id, slot::INT AS slot,
    element ->> 'ruleId' AS outer_rule_id,
    element ->> 'ruleName' AS rule_name,
    message ->> 'ruleId' AS rule_id,
    coalesce(json_type(message) = 'OBJECT', false) AS message_ok,
    coalesce((message ->> 'hit') = 'true', false) AS is_hit
FROM messages

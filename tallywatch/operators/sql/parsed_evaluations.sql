-- The log with each payload as a JSON object, or null where it is not one.
SELECT eval_ts, date_trunc('week', eval_ts)::DATE AS week_start, body,
    body ->> 'transactionId' AS txn_id,
    CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]')
         ELSE [] END AS elements
FROM (
    SELECT make_timestamp(epoch_us(eval_ts)) AS eval_ts,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
             THEN try_cast(payload AS JSON) END AS body
    FROM rule_evaluations
)

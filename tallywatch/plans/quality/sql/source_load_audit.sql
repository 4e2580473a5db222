-- Each source is turned into (table, column, value) cells by way of JSON.
WITH whole_rows AS (
    SELECT 'screened_txns' AS table_name, to_json(t) AS entry FROM screened_txns t
    UNION ALL SELECT 'excluded_accounts', to_json(t) FROM excluded_accounts t
    UNION ALL SELECT 'client_segments', to_json(t) FROM client_segments t
    UNION ALL SELECT 'rule_versions', to_json(t) FROM rule_versions t
    UNION ALL SELECT 'rule_evaluations', to_json(t) FROM rule_evaluations t
),
declared AS (
    SELECT 'screened_txns' AS table_name, column_name FROM (DESCRIBE screened_txns)
    UNION ALL SELECT 'excluded_accounts', column_name FROM (DESCRIBE excluded_accounts)
    UNION ALL SELECT 'client_segments', column_name FROM (DESCRIBE client_segments)
    UNION ALL SELECT 'rule_versions', column_name FROM (DESCRIBE rule_versions)
    UNION ALL SELECT 'rule_evaluations', column_name FROM (DESCRIBE rule_evaluations)
),
cells AS (
    SELECT table_name, column_name, entry, entry ->> column_name AS cell
    FROM declared
    LEFT JOIN whole_rows USING (table_name)
)
SELECT table_name, column_name,
    count(entry) AS row_count,
    count(entry) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    count(entry) - count(DISTINCT entry) AS surplus_rows
FROM cells
GROUP BY ALL

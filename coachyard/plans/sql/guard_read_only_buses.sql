SELECT statement_id, count(DISTINCT change_id) FILTER (op = 'I') AS inserts,
       count(DISTINCT change_id) FILTER (op = 'U') AS updates,
       count(DISTINCT change_id) FILTER (op = 'D') AS deletes,
       false AS accepted, 'Input, modification or deletion of rows not allowed' AS message,
       (SELECT count(*) FROM buses) AS buses_after
FROM row_changes
WHERE target_table = 'buses'
GROUP BY statement_id

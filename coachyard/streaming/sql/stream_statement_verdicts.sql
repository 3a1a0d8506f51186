WITH judged AS (
    SELECT DISTINCT change_id, statement_id, target_table,
           CASE WHEN target_table = 'buses' THEN 'read_only'
                WHEN op NOT IN ('I', 'U') THEN NULL
                WHEN target_table = 'trips' AND year(trip_date) NOT IN (2016, 2017) THEN 'trip_date'
                WHEN target_table = 'customers' AND length(rtrim(first_name, ' ')) > 20
                THEN 'first_name' END AS fault
    FROM row_changes
)
SELECT statement_id, target_table, max(fault) AS reason, count(*) AS rows_sent,
       count(fault) AS bad_rows, min(change_id) FILTER (fault IS NOT NULL) AS first_bad_change_id
FROM judged
GROUP BY ALL
HAVING bad_rows > 0

WITH inserts AS (
    SELECT DISTINCT * FROM row_changes WHERE op = 'I'
), pool AS (
    SELECT 'tickets' AS table_name, ticket_id AS key_value, true AS is_stored FROM tickets
    UNION ALL SELECT 'trips', trip_id, true FROM trips
    UNION ALL SELECT 'buses', bus_id, true FROM buses
    UNION ALL SELECT 'customers', customer_id, true FROM customers
    UNION ALL SELECT target_table, ticket_id, false FROM inserts WHERE target_table = 'tickets'
    UNION ALL SELECT target_table, trip_id, false FROM inserts WHERE target_table = 'trips'
    UNION ALL SELECT target_table, bus_id, false FROM inserts WHERE target_table = 'buses'
    UNION ALL SELECT target_table, customer_id, false FROM inserts WHERE target_table = 'customers'
)
SELECT table_name, key_value, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS inserted_rows
FROM pool
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1

WITH counts AS (
    SELECT 'tickets' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tickets
    UNION ALL BY NAME
    SELECT 'trips' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM trips
    UNION ALL BY NAME
    SELECT 'routes' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM routes
    UNION ALL BY NAME
    SELECT 'buses' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM buses
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'locations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM locations
), lists (table_name, id_column) AS (
    VALUES ('weekdays', 'weekday_id'), ('cabin_types', 'cabin_type_id'),
           ('cities_states', 'city_state_id'), ('location_types', 'location_type_id'),
           ('discounts', 'discount_id')
), list_counts AS (
    SELECT table_name, count(code_id) AS row_count,
           unnest([id_column, 'name', 'percentage']) AS column_name,
           unnest([count(code_id), count(name), count(percentage)]) AS filled
    FROM lists LEFT JOIN code_lists ON list_name = table_name
    GROUP BY table_name, id_column
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
UNION ALL
SELECT table_name, column_name, row_count, row_count - filled
FROM list_counts
WHERE column_name <> 'percentage' OR table_name = 'discounts'

WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), held AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, email AS spelling FROM customers
    UNION ALL SELECT 'employees', employee_id, email FROM employees
    UNION ALL SELECT 'locations', location_id, name FROM locations
    UNION ALL SELECT 'buses', bus_id, license_plate FROM buses
    UNION ALL SELECT 'payments', payment_id, transaction_id FROM latest
)
SELECT table_name, row_id, lower(rtrim(spelling, ' ')) AS folded_value,
       count(*) OVER (PARTITION BY table_name, lower(rtrim(spelling, ' '))) AS group_size
FROM held
QUALIFY group_size > 1

SELECT 'customers' AS table_name, customer_id AS row_id, 'first_name' AS rule_name
FROM customers WHERE rtrim(first_name, ' ') = ''
UNION ALL
SELECT 'locations', location_id, 'name' FROM locations WHERE rtrim(name, ' ') = ''
UNION ALL
SELECT 'employees', employee_id, 'phone' FROM employees
WHERE length(rtrim(phone1, ' ')) < 10 AND length(rtrim(phone2, ' ')) < 10

WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), listed AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, 'gender' AS column_name,
           gender AS bad_value, ['m', 'f'] AS allowed
    FROM customers
    UNION SELECT 'employees', employee_id, 'gender', gender, ['m', 'f'] FROM employees
    UNION SELECT 'payments', payment_id, 'status', status,
                 ['pending', 'completed', 'failed', 'refunded']
          FROM latest
    UNION SELECT 'adjustments', adjustment_id, 'status', status,
                 ['pending', 'processed', 'rejected']
          FROM adjustments WHERE kind = 'refund'
    UNION SELECT 'adjustments', adjustment_id, 'initiated_by', initiated_by, ['customer', 'company']
          FROM adjustments WHERE kind = 'cancellation'
)
SELECT * EXCLUDE (allowed)
FROM listed
WHERE NOT list_contains(allowed, lower(rtrim(bad_value, ' ')))

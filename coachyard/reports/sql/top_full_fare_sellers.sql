SELECT employee_id, first_name, last_name, count(*) AS tickets_sold
FROM tickets JOIN employees USING (employee_id)
WHERE discount_id IS NULL AND year(purchase_date) = 2017 AND quarter(purchase_date) = 4
GROUP BY ALL
ORDER BY tickets_sold DESC, employee_id
LIMIT 5

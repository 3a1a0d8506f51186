SELECT employee_id, first_name, last_name, sum(final_price)::DECIMAL(20, 2) AS total_revenue
FROM tickets JOIN employees USING (employee_id)
JOIN trips USING (trip_id) JOIN routes USING (route_id)
JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
WHERE discount_id IS NOT NULL AND year(purchase_date) = 2017
  AND lower(rtrim(name, ' ')) NOT IN ('saturday', 'sunday')
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, employee_id
LIMIT 5

SELECT monthname(trip_date) AS month, month(trip_date)::INT AS month_number,
       count(customer_id) / nullif(count(*) - count(customer_id), 0)
           AS ratio_registered_to_nonregistered
FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
WHERE year(trip_date) = 2017 AND start_time_actual > 11 * 3600
  AND lower(rtrim(name, ' ')) IN ('saturday', 'sunday')
GROUP BY ALL
ORDER BY month_number

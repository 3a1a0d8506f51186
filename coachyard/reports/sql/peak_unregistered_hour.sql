SELECT DISTINCT ON (lower(rtrim(name, ' ')))
       min(name) AS weekday_name, start_time_actual // 3600 AS departure_hour,
       count(*) AS tickets_sold
FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
WHERE customer_id IS NULL AND year(trip_date) = 2017 AND start_time_actual > 11 * 3600
  AND lower(rtrim(name, ' ')) NOT IN ('saturday', 'sunday')
GROUP BY lower(rtrim(name, ' ')), departure_hour
ORDER BY lower(rtrim(name, ' ')), tickets_sold DESC, departure_hour

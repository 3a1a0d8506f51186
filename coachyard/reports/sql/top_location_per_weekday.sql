SELECT DISTINCT ON (weekday_id)
       weekday_id, days.name AS weekday_name, min(locations.name) AS purchase_location,
       count(*) AS total_tickets
FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
JOIN code_lists AS days ON list_name = 'weekdays' AND code_id = weekday_id
JOIN locations ON location_id = purchase_location_id
WHERE customer_id IS NULL AND weekday_id BETWEEN 1 AND 5
  AND year(purchase_date) = 2016 AND month(purchase_date) <= 6
GROUP BY weekday_id, days.name, lower(rtrim(locations.name, ' '))
ORDER BY weekday_id, total_tickets DESC, lower(rtrim(locations.name, ' ')) NULLS FIRST

SELECT route_id,
       count(customer_id) FILTER (boarding_date IS NULL OR boarding_time IS NULL) AS missed_trips
FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE trip_date BETWEEN '2017-01-01' AND '2017-06-30'
GROUP BY ALL
HAVING missed_trips > 0
ORDER BY missed_trips, route_id
LIMIT 3

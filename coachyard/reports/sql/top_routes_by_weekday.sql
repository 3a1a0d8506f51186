SELECT route_id, cities.name AS origin_city, weekday_id, days.name AS weekday_name,
       count(*) AS trip_count
FROM trips JOIN routes USING (route_id)
JOIN code_lists AS days ON days.list_name = 'weekdays' AND days.code_id = weekday_id
JOIN code_lists AS cities
  ON cities.list_name = 'cities_states' AND cities.code_id = city_state_id_origin
WHERE year(trip_date) = 2016
GROUP BY route_id, cities.name, weekday_id, days.name
QUALIFY row_number() OVER (PARTITION BY weekday_id ORDER BY count(*) DESC, route_id) <= 5

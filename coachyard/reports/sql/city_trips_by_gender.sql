SELECT min(name) AS name, count(*) AS trips_total,
       count(*) FILTER (lower(rtrim(gender, ' ')) = 'm') AS trips_male,
       count(*) FILTER (lower(rtrim(gender, ' ')) = 'f') AS trips_female
FROM tickets JOIN trips USING (trip_id) JOIN customers USING (customer_id)
JOIN code_lists AS cities ON list_name = 'cities_states' AND code_id = city_state_id
WHERE year(trip_date) = 2016
GROUP BY lower(rtrim(cities.name, ' '))
ORDER BY trips_total DESC, lower(rtrim(cities.name, ' ')) NULLS FIRST
LIMIT 10

SELECT min(name) AS name, count(DISTINCT customer_id) AS customers_cnt, count(*) AS trip_cnt,
       CASE WHEN year(birth_date) >= 1996 THEN '20 or younger'
            WHEN year(birth_date) >= 1981 THEN '21 to 35'
            WHEN year(birth_date) >= 1951 THEN '36 to 65'
            ELSE '65 or older' END AS age_group
FROM tickets JOIN trips USING (trip_id) JOIN customers USING (customer_id)
JOIN code_lists AS cities ON list_name = 'cities_states' AND code_id = city_state_id
WHERE year(trip_date) = 2016 AND cities.name IS NOT NULL
GROUP BY age_group, lower(rtrim(cities.name, ' '))
QUALIFY row_number() OVER (
    PARTITION BY age_group
    ORDER BY count(DISTINCT customer_id) DESC, count(*) DESC, lower(rtrim(cities.name, ' '))
) <= 2

SELECT year(trip_date)::INT AS trip_year,
       CASE WHEN year(trip_date) - year(birth_date) <= 20 THEN '20 or younger'
            WHEN year(trip_date) - year(birth_date) <= 35 THEN '21 to 35'
            WHEN year(trip_date) - year(birth_date) <= 65 THEN '36 to 65'
            ELSE '65 or older' END AS age_group,
       city_state_id, count(*) AS tickets_sold, count(DISTINCT customer_id) AS travellers
FROM tickets JOIN trips USING (trip_id) JOIN customers USING (customer_id)
WHERE trip_date IS NOT NULL AND city_state_id IS NOT NULL
GROUP BY trip_year, age_group, ROLLUP (city_state_id)

SELECT ticket_id, purchase_date, final_price, trip_date, trips.route_id,
       days.name AS weekday_name, capacity, cities.name AS home_city,
       locations.name AS location_name,
       (year(purchase_date) - year(birth_date))::INT AS age_at_purchase,
       (final_price::DECIMAL(20, 2) * discounts.percentage * 0.01)::DECIMAL(18, 6)
           AS discount_amount,
       tickets.customer_id IS NOT NULL AS registered,
       boarding_date IS NULL OR boarding_time IS NULL AS no_show
FROM tickets
LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id) LEFT JOIN buses USING (bus_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN locations ON location_id = purchase_location_id
LEFT JOIN code_lists AS days ON days.list_name = 'weekdays' AND days.code_id = weekday_id
LEFT JOIN code_lists AS cities
       ON cities.list_name = 'cities_states' AND cities.code_id = city_state_id
LEFT JOIN code_lists AS discounts
       ON discounts.list_name = 'discounts' AND discounts.code_id = discount_id

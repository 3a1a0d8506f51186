SELECT DISTINCT ON (weekday_id)
       name AS weekday_name, scheduled_start_time,
       sum(final_price)::DECIMAL(20, 2) AS generated_revenue
FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
WHERE city_state_id_origin = 1 AND weekday_id BETWEEN 1 AND 5
GROUP BY weekday_id, name, scheduled_start_time
ORDER BY weekday_id, generated_revenue DESC NULLS LAST, scheduled_start_time NULLS FIRST

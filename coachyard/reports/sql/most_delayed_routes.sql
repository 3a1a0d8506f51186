SELECT route_id,
       sum(greatest(floor(start_time_actual / 60) - floor(scheduled_start_time / 60), 0))::BIGINT
           AS total_delayed_minutes
FROM trips JOIN routes USING (route_id)
JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
WHERE year(trip_date) = 2017 AND lower(rtrim(name, ' ')) IN ('saturday', 'sunday')
GROUP BY ALL
ORDER BY total_delayed_minutes DESC, route_id
LIMIT 3

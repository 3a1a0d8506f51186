WITH sold AS (
    SELECT route_id, name AS weekday_name, count(*) AS tickets_sold
    FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
    JOIN code_lists ON list_name = 'weekdays' AND code_id = weekday_id
    WHERE trip_date BETWEEN '2016-06-01' AND '2016-08-31'
      AND start_time_actual BETWEEN 14 * 3600 AND 20 * 3600
      AND lower(rtrim(name, ' ')) IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday')
    GROUP BY ALL
)
SELECT DISTINCT ON (lower(rtrim(weekday_name, ' '))) *
FROM sold
ORDER BY lower(rtrim(weekday_name, ' ')), tickets_sold DESC, route_id

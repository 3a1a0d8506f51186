SELECT trip_id, route_id, trip_date,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday_id]
           AS timetable_weekday,
       dayname(trip_date) AS calendar_weekday, count(ticket_id) AS tickets_sold,
       CAST(coalesce(sum(final_price), 0) AS DECIMAL(20, 2)) AS revenue
FROM trips JOIN routes USING (route_id) LEFT JOIN tickets USING (trip_id)
WHERE weekday_id BETWEEN 1 AND 7 AND isodow(trip_date) <> weekday_id
GROUP BY ALL

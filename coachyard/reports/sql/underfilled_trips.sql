SELECT trip_id, trip_date AS date, bus_id, count(ticket_id) AS tickets_sold, capacity,
       ((capacity::BIGINT + 9) // 10)::INT AS minimum_required_passengers
FROM trips JOIN buses USING (bus_id) LEFT JOIN tickets USING (trip_id)
WHERE trip_date BETWEEN '2016-01-01' AND '2017-12-31'
GROUP BY ALL
HAVING 10 * tickets_sold < capacity

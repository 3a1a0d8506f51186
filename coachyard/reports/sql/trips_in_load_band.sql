SELECT trip_id, capacity, count(*) AS quantity
FROM trips JOIN buses USING (bus_id) JOIN tickets USING (trip_id)
WHERE trip_date BETWEEN '2016-01-01' AND '2017-12-31'
GROUP BY ALL
HAVING 4 * quantity BETWEEN capacity AND 3 * capacity::BIGINT
ORDER BY quantity DESC, trip_id

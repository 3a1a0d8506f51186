SELECT trip_id, capacity, count(ticket_id) AS tickets_sold,
       CASE WHEN 10 * tickets_sold < capacity THEN 'underfilled'
            WHEN 4 * tickets_sold BETWEEN capacity AND 3 * capacity::BIGINT THEN 'in_band'
            WHEN tickets_sold > capacity THEN 'oversold'
            ELSE 'other' END AS load_state
FROM trips JOIN buses USING (bus_id) LEFT JOIN tickets USING (trip_id)
WHERE capacity > 0
GROUP BY trip_id, capacity

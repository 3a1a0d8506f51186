SELECT ticket_id, trip_id, capacity,
       row_number() OVER (
           PARTITION BY trip_id
           ORDER BY purchase_date NULLS FIRST, purchase_time NULLS FIRST, ticket_id
       ) AS sale_no
FROM tickets JOIN trips USING (trip_id) JOIN buses USING (bus_id)
WHERE capacity > 0
QUALIFY sale_no > capacity

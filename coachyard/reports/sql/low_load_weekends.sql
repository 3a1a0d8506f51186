WITH loads AS (
    SELECT trip_id, trip_date, capacity, count(*) AS sold
    FROM trips JOIN buses USING (bus_id) JOIN tickets USING (trip_id)
    WHERE year(trip_date) = 2016 AND isodow(trip_date) >= 6
    GROUP BY ALL
)
-- Week 1 of 2016 began on Sunday 27 December.
SELECT ((trip_date - DATE '2015-12-27') // 7 + 1)::INT AS week_number,
       sum(sold) / nullif(sum(capacity), 0) AS load_ratio
FROM loads
GROUP BY ALL
HAVING load_ratio >= 0.1 AND load_ratio <= 0.3
ORDER BY week_number

SELECT sum(final_price)::DECIMAL(20, 2) AS max_revenue, trip_id
FROM trips JOIN tickets USING (trip_id)
WHERE trip_date BETWEEN '2016-01-01' AND '2016-03-31' AND isodow(trip_date) <= 5
GROUP BY trip_id
ORDER BY max_revenue DESC NULLS LAST, trip_id
LIMIT 10

SELECT trip_id, count(customer_id) AS registered_count,
       count(*) - count(customer_id) AS non_registered_count
FROM trips JOIN tickets USING (trip_id)
WHERE trip_date BETWEEN '2017-07-01' AND '2017-12-31'
GROUP BY ALL
HAVING 2 * count(customer_id) > count(*)

SELECT customer_id, first_name, last_name, count(*) AS tickets_bought,
       sum(final_price)::DECIMAL(20, 2) AS total_revenue
FROM tickets JOIN customers USING (customer_id) JOIN trips USING (trip_id)
WHERE boarding_date BETWEEN '2016-01-01' AND '2016-04-30' AND start_time_actual > 11 * 3600
GROUP BY ALL
ORDER BY tickets_bought DESC, customer_id
LIMIT 3

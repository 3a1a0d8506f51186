SELECT location_type_id, count(*) AS tickets_sold
FROM tickets JOIN customers USING (customer_id) JOIN locations ON location_id = purchase_location_id
WHERE strftime(purchase_date, '%Y-%m') IN ('2016-01', '2016-02', '2017-01', '2017-02')
GROUP BY ALL
ORDER BY tickets_sold DESC, location_type_id NULLS FIRST
LIMIT 3

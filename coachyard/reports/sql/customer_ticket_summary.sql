SELECT customer_id, first_name, last_name, birth_date,
       -- On the last day of February, every birthday from March on is still ahead.
       (2018 - year(birth_date) - if(month(birth_date) > 2, 1, 0))::INT AS age,
       count(ticket_id) AS tickets_bought
FROM customers LEFT JOIN tickets USING (customer_id)
GROUP BY ALL
ORDER BY tickets_bought DESC, customer_id
LIMIT 50

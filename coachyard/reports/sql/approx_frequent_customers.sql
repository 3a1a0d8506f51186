SELECT customer_id, count(*) AS estimated_tickets,
       (SELECT count(customer_id) FROM tickets) AS registered_tickets
FROM tickets
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING 1000 * count(*) > (SELECT count(customer_id) FROM tickets)

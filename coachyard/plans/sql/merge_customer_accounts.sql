SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(rtrim(email, ' '))) AS merged_into,
       (SELECT count(*) FROM tickets WHERE tickets.customer_id = customers.customer_id)
           AS tickets_moved
FROM customers
WHERE rtrim(email, ' ') <> ''
QUALIFY merged_into < customer_id

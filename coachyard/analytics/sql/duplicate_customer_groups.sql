WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email:' || lower(rtrim(email, ' ')) AS contact
    FROM customers WHERE rtrim(email, ' ') <> ''
    UNION
    SELECT customer_id, 'phone:' || lower(rtrim(phone, ' '))
    FROM (SELECT customer_id, unnest([phone1, phone2]) AS phone FROM customers)
    WHERE length(rtrim(phone, ' ')) >= 10
), neighbours AS (
    SELECT customer_id, lag(customer_id) OVER (PARTITION BY contact ORDER BY customer_id) AS partner
    FROM contacts
    QUALIFY partner IS NOT NULL
), links AS (
    SELECT customer_id, partner FROM neighbours UNION SELECT partner, customer_id FROM neighbours
), reached AS (
    SELECT customer_id, customer_id AS origin FROM links
    GROUP BY customer_id HAVING customer_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id

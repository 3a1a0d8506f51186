SELECT min(name) AS cabin_type, count(*) AS tickets_sold
FROM tickets JOIN code_lists ON list_name = 'cabin_types' AND code_id = cabin_type_id
WHERE customer_id IS NOT NULL AND discount_id IS NULL
  AND purchase_date BETWEEN '2017-01-01' AND '2017-03-31'
GROUP BY lower(rtrim(name, ' '))
ORDER BY tickets_sold DESC, lower(rtrim(name, ' ')) NULLS FIRST
LIMIT 1

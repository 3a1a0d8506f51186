SELECT discount_id, name AS discount_name, count(*) AS discount_count,
       sum(final_price::DECIMAL(20, 2) * percentage * 0.01)::DECIMAL(30, 6) AS total_discount
FROM tickets ANTI JOIN customers USING (customer_id)
JOIN code_lists ON list_name = 'discounts' AND code_id = discount_id
WHERE year(purchase_date) = 2017 AND month(purchase_date) IN (2, 4, 6, 8, 10, 12)
GROUP BY ALL
ORDER BY discount_count DESC, discount_id
LIMIT 2

SELECT sum(final_price::DECIMAL(20, 2) * percentage * 0.01)::DECIMAL(30, 6)
           AS total_discounted_amount,
       count(*) AS tickets_with_discount
FROM tickets JOIN customers USING (customer_id)
JOIN code_lists ON list_name = 'discounts' AND code_id = discount_id
WHERE year(purchase_date) = 2017 AND 2017 - year(birth_date) NOT BETWEEN 23 AND 65

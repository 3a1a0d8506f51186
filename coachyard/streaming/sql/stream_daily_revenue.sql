SELECT purchase_date, purchase_location_id, count(*) AS tickets_sold,
       count(customer_id) AS registered, count(discount_id) AS discounted,
       sum(final_price)::DECIMAL(20, 2) AS revenue
FROM tickets
GROUP BY ALL

WITH judged AS (
    SELECT ticket_id, [
        if(final_price < 0, 'price', NULL),
        if(purchase_date > boarding_date, 'dates', NULL),
        if(purchase_time >= 86400, 'purchase_time', NULL),
        if(boarding_time >= 86400, 'boarding_time', NULL),
        if(trip_id IS NULL OR trip_id IN (SELECT trip_id FROM trips), NULL, 'trip'),
        if(customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers),
           NULL, 'customer'),
        if(employee_id IS NULL OR employee_id IN (SELECT employee_id FROM employees),
           NULL, 'employee'),
        if(purchase_location_id IS NULL
           OR purchase_location_id IN (SELECT location_id FROM locations), NULL, 'location'),
        if(cabin_type_id IS NULL
           OR cabin_type_id IN (SELECT code_id FROM code_lists WHERE list_name = 'cabin_types'),
           NULL, 'cabin_type'),
        if(discount_id IS NULL
           OR discount_id IN (SELECT code_id FROM code_lists WHERE list_name = 'discounts'),
           NULL, 'discount')
    ] AS verdicts
    FROM tickets
)
SELECT ticket_id, [rule FOR rule IN verdicts IF rule IS NOT NULL] AS failed_rules
FROM judged
WHERE list_count(verdicts) > 0

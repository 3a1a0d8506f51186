SELECT ticket_id, min(ticket_id) OVER same_sale AS original_ticket_id
FROM tickets
WINDOW same_sale AS (
    PARTITION BY trip_id, customer_id, customer_name, employee_id, purchase_date, purchase_time,
                 boarding_date, boarding_time, purchase_location_id, cabin_type_id, discount_id,
                 final_price
)
QUALIFY ticket_id > original_ticket_id

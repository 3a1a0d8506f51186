SELECT DISTINCT ON (ticket_id)
       ticket_id, trip_id, customer_id, customer_name, employee_id, purchase_date, purchase_time,
       boarding_date, boarding_time, purchase_location_id, cabin_type_id, discount_id,
       price AS final_price, change_id AS last_change_id
FROM row_changes JOIN (SELECT ticket_id, final_price AS price FROM tickets) USING (ticket_id)
WHERE target_table = 'tickets' AND op = 'U'
ORDER BY ticket_id, changed_at DESC, change_id DESC

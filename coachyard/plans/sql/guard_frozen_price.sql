WITH versions AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'tickets' AND op = 'U'
    UNION ALL BY NAME
    SELECT * FROM tickets
)
SELECT DISTINCT ON (ticket_id)
       ticket_id, trip_id, customer_id, customer_name, employee_id, purchase_date, purchase_time,
       boarding_date, boarding_time, purchase_location_id, cabin_type_id, discount_id,
       price AS final_price,
       count(*) FILTER (coalesce(versions.final_price, -1) <> coalesce(price, -1))
           OVER (PARTITION BY ticket_id) AS prices_kept
FROM versions JOIN (SELECT ticket_id, final_price AS price FROM tickets) USING (ticket_id)
ORDER BY ticket_id, changed_at DESC NULLS LAST, change_id DESC

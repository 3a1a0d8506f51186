WITH flagged AS (
    SELECT DISTINCT *,
           (trip_id IN (SELECT trip_id FROM row_changes SEMI JOIN trips USING (trip_id)
                        WHERE target_table = 'trips' AND op = 'D')) IS TRUE AS lost_trip,
           (customer_id IN (SELECT customer_id
                            FROM row_changes SEMI JOIN customers USING (customer_id)
                            WHERE target_table = 'customers' AND op = 'D')) IS TRUE AS lost_customer
    FROM adjustments
    WHERE kind = 'cancellation'
)
SELECT adjustment_id, if(lost_trip, NULL, trip_id) AS trip_id, ticket_id,
       if(lost_customer, NULL, customer_id) AS customer_id, lost_trip OR lost_customer AS cleared,
       lost_trip AND ticket_id IS NULL AS breaks_check
FROM flagged

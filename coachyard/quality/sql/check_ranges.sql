WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
)
SELECT 'tickets' AS table_name, ticket_id AS row_id, 'final_price' AS column_name
FROM tickets WHERE final_price < 0
UNION SELECT 'tickets', ticket_id, 'purchase_time' FROM tickets WHERE purchase_time >= 86400
UNION SELECT 'tickets', ticket_id, 'boarding_time' FROM tickets WHERE boarding_time >= 86400
UNION SELECT 'trips', trip_id, 'trip_date' FROM trips WHERE year(trip_date) NOT IN (2016, 2017)
UNION SELECT 'buses', bus_id, 'capacity' FROM buses WHERE capacity <= 0
UNION SELECT 'payments', payment_id, 'amount' FROM latest WHERE amount <= 0
UNION SELECT 'adjustments', adjustment_id, 'amount' FROM adjustments
      WHERE kind = 'refund' AND amount <= 0 OR kind = 'exchange' AND amount < 0

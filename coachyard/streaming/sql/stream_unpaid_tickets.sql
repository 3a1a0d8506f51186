WITH due AS (
    SELECT ticket_id, customer_id, purchase_date + to_seconds(purchase_time) AS purchased_at,
           final_price
    FROM tickets
)
SELECT * FROM due
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM payments
    WHERE payments.ticket_id = due.ticket_id AND lower(rtrim(status, ' ')) = 'completed'
      AND updated_at BETWEEN purchased_at AND purchased_at + INTERVAL 24 HOURS
)

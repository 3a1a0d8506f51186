WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), screened AS (
    SELECT payment_id, lower(rtrim(transaction_id, ' ')) AS folded_id,
           CASE WHEN ticket_id IS NULL OR amount IS NULL OR payment_date IS NULL
                     OR method_id IS NULL OR status IS NULL THEN 'missing'
                WHEN amount <= 0 OR lower(rtrim(status, ' '))
                     NOT IN ('pending', 'completed', 'failed', 'refunded') THEN 'check'
                WHEN ticket_id NOT IN (SELECT ticket_id FROM tickets) OR method_id NOT IN (
                         SELECT code_id FROM code_lists WHERE list_name = 'payment_methods')
                THEN 'reference' END AS fault
    FROM latest
), paid AS (
    SELECT 'payment' AS kind, payment_id AS row_id,
           coalesce(fault, if(payment_id = min(payment_id) OVER (PARTITION BY fault, folded_id),
                              'loaded', 'duplicate')) AS outcome
    FROM screened
), adjusted AS (
    SELECT DISTINCT *,
           ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM tickets) AS no_ticket
    FROM adjustments
)
SELECT * FROM paid
UNION ALL
SELECT kind, adjustment_id,
       CASE WHEN adjustment_date IS NULL OR ticket_id IS NULL OR payment_id IS NULL
                 OR amount IS NULL OR status IS NULL THEN 'missing'
            WHEN amount <= 0
                 OR lower(rtrim(status, ' ')) NOT IN ('pending', 'processed', 'rejected')
            THEN 'check'
            WHEN no_ticket OR payment_id NOT IN (SELECT row_id FROM paid WHERE outcome = 'loaded')
            THEN 'reference'
            ELSE 'loaded' END
FROM adjusted WHERE kind = 'refund'
UNION ALL
SELECT kind, adjustment_id,
       CASE WHEN adjustment_date IS NULL OR ticket_id IS NULL OR new_ticket_id IS NULL
                 OR amount IS NULL THEN 'missing'
            WHEN amount < 0 OR ticket_id = new_ticket_id THEN 'check'
            WHEN no_ticket OR new_ticket_id NOT IN (SELECT ticket_id FROM tickets) THEN 'reference'
            ELSE 'loaded' END
FROM adjusted WHERE kind = 'exchange'
UNION ALL
SELECT kind, adjustment_id,
       CASE WHEN adjustment_date IS NULL OR initiated_by IS NULL THEN 'missing'
            WHEN coalesce(trip_id, ticket_id) IS NULL
                 OR lower(rtrim(initiated_by, ' ')) NOT IN ('customer', 'company') THEN 'check'
            WHEN no_ticket OR trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips)
                 OR customer_id IS NOT NULL
                    AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'reference'
            ELSE 'loaded' END
FROM adjusted WHERE kind = 'cancellation'

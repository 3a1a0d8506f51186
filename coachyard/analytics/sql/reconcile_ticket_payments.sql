WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), balances AS (
    SELECT ticket_id, final_price,
           (SELECT coalesce(sum(amount), 0) FROM latest
            WHERE latest.ticket_id = tickets.ticket_id
              AND lower(rtrim(status, ' ')) IN ('completed', 'refunded'))::DECIMAL(20, 2) AS paid,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM adjustments) AS once
            WHERE once.ticket_id = tickets.ticket_id AND kind = 'refund'
              AND lower(rtrim(status, ' ')) = 'processed')::DECIMAL(20, 2) AS refunded
    FROM tickets
    WHERE customer_id IS NOT NULL AND final_price IS NOT NULL
)
SELECT *, CASE WHEN refunded > greatest(paid, 0) THEN 'over_refunded'
               WHEN paid < final_price THEN 'underpaid'
               ELSE 'overpaid' END AS finding
FROM balances
WHERE refunded > greatest(paid, 0) OR paid <> final_price

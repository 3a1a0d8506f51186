WITH named AS (
    SELECT DISTINCT statement_id, customer_id,
           max(changed_at) OVER (PARTITION BY statement_id) >= DATE '2018-02-14' AS withdrawn
    FROM row_changes WHERE target_table = 'customers' AND op = 'D'
), latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), gone AS (
    SELECT * FROM named SEMI JOIN customers USING (customer_id)
), gone_tickets AS (
    SELECT statement_id, ticket_id FROM gone JOIN tickets USING (customer_id)
), gone_payments AS (
    SELECT statement_id, payment_id FROM gone_tickets JOIN latest USING (ticket_id)
), gone_refunds AS (
    SELECT statement_id, adjustment_id FROM gone_payments JOIN adjustments USING (payment_id)
    WHERE kind = 'refund'
), blocking AS (
    SELECT statement_id, adjustment_id FROM gone_tickets JOIN adjustments USING (ticket_id)
    WHERE kind IN ('refund', 'exchange', 'cancellation')
    UNION
    SELECT statement_id, adjustment_id FROM gone_tickets
    JOIN adjustments ON kind = 'exchange' AND new_ticket_id = gone_tickets.ticket_id
    EXCEPT
    SELECT * FROM gone_refunds
), effects AS (
    SELECT statement_id, 'customers' AS table_name, customer_id AS row_id, 'restored' AS effect
    FROM gone
    UNION ALL SELECT statement_id, 'tickets', ticket_id, 'restored' FROM gone_tickets
    UNION ALL SELECT statement_id, 'payments', payment_id, 'restored' FROM gone_payments
    UNION ALL SELECT statement_id, 'adjustments', adjustment_id, 'restored' FROM gone_refunds
    UNION ALL SELECT statement_id, 'adjustments', adjustment_id, 'relinked'
              FROM gone JOIN adjustments USING (customer_id) WHERE kind = 'cancellation'
)
SELECT table_name, row_id, effect
FROM effects ANTI JOIN blocking USING (statement_id)
JOIN (SELECT DISTINCT statement_id, withdrawn FROM named) USING (statement_id)
GROUP BY ALL
HAVING bool_and(withdrawn)

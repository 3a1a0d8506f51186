WITH named AS (
    SELECT DISTINCT statement_id, customer_id FROM row_changes
    WHERE target_table = 'customers' AND op = 'D'
), latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), once AS (
    SELECT DISTINCT * FROM adjustments
), gone AS (
    SELECT * FROM named SEMI JOIN customers USING (customer_id)
), gone_tickets AS (
    SELECT statement_id, ticket_id FROM gone JOIN tickets USING (customer_id)
), gone_payments AS (
    SELECT statement_id, payment_id FROM gone_tickets JOIN latest USING (ticket_id)
), gone_refunds AS (
    SELECT statement_id, adjustment_id FROM gone_payments JOIN once USING (payment_id)
    WHERE kind = 'refund'
), blocking AS (
    SELECT statement_id, adjustment_id FROM gone_tickets JOIN once USING (ticket_id)
    WHERE kind IN ('refund', 'exchange', 'cancellation')
    UNION
    SELECT statement_id, adjustment_id
    FROM gone_tickets JOIN once ON kind = 'exchange' AND new_ticket_id = gone_tickets.ticket_id
    EXCEPT
    SELECT * FROM gone_refunds
), effects AS (
    SELECT statement_id, 'named' AS effect FROM named
    UNION ALL SELECT statement_id, 'customer' FROM gone
    UNION ALL SELECT statement_id, 'ticket' FROM gone_tickets
    UNION ALL SELECT statement_id, 'payment' FROM gone_payments
    UNION ALL SELECT statement_id, 'refund' FROM gone_refunds
    UNION ALL SELECT statement_id, 'blocker' FROM blocking
    UNION ALL SELECT statement_id, 'cleared' FROM gone JOIN once USING (customer_id)
              WHERE kind = 'cancellation'
)
SELECT statement_id, count(*) FILTER (effect = 'customer') AS customers_removed,
       count(*) FILTER (effect = 'ticket') AS tickets_removed,
       count(*) FILTER (effect = 'payment') AS payments_removed,
       count(*) FILTER (effect = 'refund') AS refunds_removed,
       count(*) FILTER (effect = 'cleared') AS cancellations_cleared,
       count(*) FILTER (effect = 'blocker') AS blockers, blockers = 0 AS accepted
FROM effects
GROUP BY statement_id

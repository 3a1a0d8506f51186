WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), gone_tickets AS (
    SELECT DISTINCT statement_id, ticket_id FROM row_changes SEMI JOIN tickets USING (ticket_id)
    WHERE target_table = 'tickets' AND op = 'D'
), gone_refunds AS (
    SELECT statement_id, adjustment_id
    FROM gone_tickets JOIN latest USING (ticket_id) JOIN adjustments USING (payment_id)
    WHERE kind = 'refund'
), mentions AS (
    SELECT ticket_id, adjustment_id, kind FROM adjustments
    WHERE kind IN ('refund', 'exchange', 'cancellation')
    UNION
    SELECT new_ticket_id, adjustment_id, kind FROM adjustments WHERE kind = 'exchange'
)
SELECT statement_id, ticket_id, adjustment_id, kind
FROM gone_tickets JOIN mentions USING (ticket_id)
ANTI JOIN gone_refunds USING (statement_id, adjustment_id)

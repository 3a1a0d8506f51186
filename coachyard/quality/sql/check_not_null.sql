WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), findings AS (
    SELECT 'trips' AS table_name, trip_id AS row_id,
           [if(bus_id IS NULL, 'bus_id', NULL), if(route_id IS NULL, 'route_id', NULL)] AS names
    FROM trips
    UNION ALL
    SELECT 'routes', route_id, ['weekday_id'] FROM routes WHERE weekday_id IS NULL
    UNION ALL
    SELECT 'payments', payment_id,
           [if(ticket_id IS NULL, 'ticket_id', NULL), if(amount IS NULL, 'amount', NULL),
            if(payment_date IS NULL, 'payment_date', NULL),
            if(method_id IS NULL, 'method_id', NULL), if(status IS NULL, 'status', NULL)]
    FROM latest
    UNION ALL
    SELECT DISTINCT 'adjustments', adjustment_id,
           [if(adjustment_date IS NULL, 'adjustment_date', NULL),
            if(kind <> 'cancellation' AND ticket_id IS NULL, 'ticket_id', NULL),
            if(kind <> 'cancellation' AND amount IS NULL, 'amount', NULL),
            if(kind = 'refund' AND payment_id IS NULL, 'payment_id', NULL),
            if(kind = 'refund' AND status IS NULL, 'status', NULL),
            if(kind = 'exchange' AND new_ticket_id IS NULL, 'new_ticket_id', NULL),
            if(kind = 'cancellation' AND initiated_by IS NULL, 'initiated_by', NULL)]
    FROM adjustments
    WHERE kind IN ('refund', 'exchange', 'cancellation')
)
SELECT table_name, row_id, unnest(list_distinct(names)) AS column_name FROM findings

SELECT 'adjustments' AS table_name, adjustment_id AS row_id, kind
FROM adjustments WHERE kind = 'cancellation' AND coalesce(trip_id, ticket_id) IS NULL
UNION
SELECT 'depot_records', record_id, kind
FROM depot_records WHERE kind = 'damage' AND coalesce(bus_id, luggage_id) IS NULL

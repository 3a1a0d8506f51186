WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), parents AS (
    SELECT list_name AS parent, code_id AS id FROM code_lists
    WHERE list_name IN ('weekdays', 'cabin_types', 'discounts', 'location_types', 'cities_states',
                        'payment_methods')
    UNION SELECT 'tickets', ticket_id FROM tickets
    UNION SELECT 'trips', trip_id FROM trips
    UNION SELECT 'routes', route_id FROM routes
    UNION SELECT 'buses', bus_id FROM buses
    UNION SELECT 'customers', customer_id FROM customers
    UNION SELECT 'employees', employee_id FROM employees
    UNION SELECT 'locations', location_id FROM locations
    UNION SELECT 'payments', payment_id FROM payments
), links (table_name, row_id, column_name, id, parent) AS (
    SELECT 'tickets', ticket_id, 'trip_id', trip_id, 'trips' FROM tickets
    UNION SELECT 'tickets', ticket_id, 'customer_id', customer_id, 'customers' FROM tickets
    UNION SELECT 'tickets', ticket_id, 'employee_id', employee_id, 'employees' FROM tickets
    UNION SELECT 'tickets', ticket_id, 'purchase_location_id', purchase_location_id, 'locations'
          FROM tickets
    UNION SELECT 'tickets', ticket_id, 'cabin_type_id', cabin_type_id, 'cabin_types' FROM tickets
    UNION SELECT 'tickets', ticket_id, 'discount_id', discount_id, 'discounts' FROM tickets
    UNION SELECT 'trips', trip_id, 'route_id', route_id, 'routes' FROM trips
    UNION SELECT 'trips', trip_id, 'bus_id', bus_id, 'buses' FROM trips
    UNION SELECT 'routes', route_id, 'weekday_id', weekday_id, 'weekdays' FROM routes
    UNION SELECT 'routes', route_id, 'city_state_id_origin', city_state_id_origin, 'cities_states'
          FROM routes
    UNION SELECT 'routes', route_id, 'city_state_id_destination', city_state_id_destination,
                 'cities_states'
          FROM routes
    UNION SELECT 'customers', customer_id, 'city_state_id', city_state_id, 'cities_states'
          FROM customers
    UNION SELECT 'locations', location_id, 'location_type_id', location_type_id, 'location_types'
          FROM locations
    UNION SELECT 'payments', payment_id, 'ticket_id', ticket_id, 'tickets' FROM latest
    UNION SELECT 'payments', payment_id, 'method_id', method_id, 'payment_methods' FROM latest
    UNION SELECT 'adjustments', adjustment_id, 'ticket_id', ticket_id, 'tickets' FROM adjustments
    UNION SELECT 'adjustments', adjustment_id, 'new_ticket_id', new_ticket_id, 'tickets'
          FROM adjustments
    UNION SELECT 'adjustments', adjustment_id, 'payment_id', payment_id, 'payments' FROM adjustments
    UNION SELECT 'adjustments', adjustment_id, 'trip_id', trip_id, 'trips' FROM adjustments
    UNION SELECT 'adjustments', adjustment_id, 'customer_id', customer_id, 'customers'
          FROM adjustments
    UNION SELECT 'depot_records', record_id, 'bus_id', bus_id, 'buses' FROM depot_records
    UNION SELECT 'depot_records', record_id, 'trip_id', trip_id, 'trips' FROM depot_records
)
SELECT table_name, row_id, column_name, id AS missing_id
FROM links ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL

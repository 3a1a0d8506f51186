SELECT 'employees' AS table_name, employee_id AS row_id,
       'birth_date' AS left_column, 'hire_date' AS right_column
FROM employees WHERE birth_date >= hire_date
UNION SELECT 'customers', customer_id, 'birth_date', 'registration_date'
      FROM customers WHERE birth_date >= registration_date
UNION SELECT 'tickets', ticket_id, 'purchase_date', 'boarding_date'
      FROM tickets WHERE purchase_date > boarding_date
UNION SELECT 'routes', route_id, 'scheduled_start_time', 'scheduled_end_time'
      FROM routes WHERE scheduled_start_time >= scheduled_end_time
UNION SELECT 'routes', route_id, 'city_state_id_origin', 'city_state_id_destination'
      FROM routes WHERE city_state_id_origin = city_state_id_destination
UNION SELECT 'adjustments', adjustment_id, 'ticket_id', 'new_ticket_id'
      FROM adjustments WHERE kind = 'exchange' AND ticket_id = new_ticket_id

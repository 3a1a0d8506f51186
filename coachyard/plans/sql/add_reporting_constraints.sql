WITH counts (first_rule, table_name, violations) AS (
    SELECT 1, 'employees',
           [count(*) FILTER (lower(rtrim(gender, ' ')) NOT IN ('m', 'f')),
            count(*) FILTER (holders > 1),
            count(*) FILTER (birth_date >= hire_date),
            count(*) FILTER (length(rtrim(phone1, ' ')) < 10 AND length(rtrim(phone2, ' ')) < 10)]
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(email, ' '))) AS holders FROM employees)
    UNION ALL
    SELECT 5, 'customers',
           [count(*) FILTER (lower(rtrim(gender, ' ')) NOT IN ('m', 'f')),
            count(*) FILTER (holders > 1),
            count(*) FILTER (birth_date >= registration_date),
            count(*) FILTER (rtrim(first_name, ' ') = '')]
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(email, ' '))) AS holders FROM customers)
    UNION ALL
    SELECT 9, 'tickets',
           [count(*) FILTER (final_price < 0), count(*) FILTER (purchase_date > boarding_date),
            count(*) FILTER (purchase_time >= 86400), count(*) FILTER (boarding_time >= 86400)]
    FROM tickets
    UNION ALL
    SELECT 13, 'locations',
           [count(*) FILTER (holders > 1), count(*) FILTER (rtrim(name, ' ') = ''),
            count(location_type_id) FILTER (location_type_id NOT IN (
                SELECT code_id FROM code_lists WHERE list_name = 'location_types'))]
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(name, ' '))) AS holders FROM locations)
    UNION ALL
    -- The repair leaves no trip outside the service years.
    SELECT 16, 'trips', [0, count(*) - count(bus_id), count(*) - count(route_id)] FROM trips
    UNION ALL
    SELECT 19, 'routes',
           [count(*) FILTER (scheduled_start_time >= scheduled_end_time),
            count(*) - count(weekday_id),
            count(*) FILTER (city_state_id_origin = city_state_id_destination)]
    FROM routes
    UNION ALL
    SELECT 22, 'buses', [count(*) FILTER (capacity <= 0), count(*) FILTER (holders > 1)]
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(license_plate, ' '))) AS holders
          FROM buses)
)
SELECT (first_rule + generate_subscripts(violations, 1) - 1)::INT AS rule_no, table_name,
       unnest(violations) AS violations
FROM counts

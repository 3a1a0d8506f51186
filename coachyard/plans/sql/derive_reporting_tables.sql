-- Each table as it loads: its otherwise good rows, of which the first gets each key and value.
WITH good_customers AS (
    SELECT customer_id FROM operational_rows
    WHERE table_name = 'Customers' AND customer_id IS NOT NULL AND registration_date IS NOT NULL
      AND length(rtrim(first_name, ' ')) <= 50 AND length(rtrim(last_name, ' ')) <= 50
      AND length(rtrim(email, ' ')) <= 100 AND length(rtrim(phone, ' ')) <= 20
      AND coalesce(length(rtrim(company_name, ' ')), 0) <= 100
      AND coalesce(length(rtrim(contact_person, ' ')), 0) <= 100
      AND (lower(rtrim(customer_type, ' ')) = 'corporate'
           OR lower(rtrim(customer_type, ' ')) = 'individual'
              AND company_name IS NULL AND contact_person IS NULL)
    QUALIFY row_id = least(min(row_id) OVER (PARTITION BY customer_id),
                           min(row_id) OVER (PARTITION BY lower(rtrim(email, ' '))),
                           min(row_id) OVER (PARTITION BY lower(rtrim(phone, ' '))))
), good_locations AS (
    SELECT location_id, lower(rtrim(city, ' ')) AS town, lower(rtrim(state, ' ')) AS region
    FROM operational_rows
    WHERE table_name = 'Locations' AND location_id IS NOT NULL
      AND length(rtrim(location_name, ' ')) <= 100 AND length(rtrim(address, ' ')) <= 255
      AND length(rtrim(city, ' ')) <= 100 AND length(rtrim(state, ' ')) <= 50
      AND length(rtrim(zip_code, ' ')) <= 20
    QUALIFY row_id = least(min(row_id) OVER (PARTITION BY location_id),
                           min(row_id) OVER (PARTITION BY lower(rtrim(location_name, ' ')),
                                                          lower(rtrim(address, ' '))))
), cities AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY town, region) AS city_id
    FROM good_locations
), good_routes AS (
    SELECT route_id,
           list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday',
                          'sunday'], lower(rtrim(day_of_week, ' ')))::BIGINT AS weekday_id,
           scheduled_time AS scheduled_start_time,
           (((scheduled_time + 60 * estimated_duration::BIGINT) % 86400 + 86400) % 86400)::INT
               AS scheduled_end_time,
           origin.city_id AS city_state_id_origin, destination.city_id AS city_state_id_destination
    FROM operational_rows
    JOIN cities origin ON origin.location_id = origin_id
    JOIN cities destination ON destination.location_id = destination_id
    WHERE table_name = 'Routes' AND route_id IS NOT NULL AND origin_id <> destination_id
      AND distance > 0 AND estimated_duration > 0 AND scheduled_time IS NOT NULL
      AND length(rtrim(day_of_week, ' ')) <= 20
    QUALIFY row_id = min(row_id) OVER (PARTITION BY route_id)
), good_buses AS (
    SELECT bus_id, capacity FROM operational_rows
    WHERE table_name = 'Buses' AND bus_id IS NOT NULL AND capacity > 0
      AND length(rtrim(model, ' ')) <= 100 AND length(rtrim(license_plate, ' ')) <= 20
      AND purchase_date <= coalesce(last_service_date, purchase_date)
      AND lower(rtrim(status, ' ')) IN ('active', 'under maintenance', 'retired')
    QUALIFY row_id = least(min(row_id) OVER (PARTITION BY bus_id),
                           min(row_id) OVER (PARTITION BY lower(rtrim(license_plate, ' '))))
), good_cabins AS (
    SELECT cabin_id, list_position(['economy', 'premium', 'vip'],
                                   lower(rtrim(cabin_type, ' ')))::BIGINT AS cabin_type_id
    FROM operational_rows SEMI JOIN good_buses USING (bus_id)
    WHERE table_name = 'Cabins' AND cabin_id IS NOT NULL AND cabin_type_id IS NOT NULL
      AND seat_count > 0 AND price_multiplier > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY cabin_id)
), good_trips AS (
    SELECT trip_id, trip_date, departure_time, route_id, bus_id
    FROM operational_rows SEMI JOIN good_buses USING (bus_id) SEMI JOIN good_routes USING (route_id)
    WHERE table_name = 'Trips' AND trip_id IS NOT NULL AND trip_date IS NOT NULL
      AND arrival_time > departure_time
      AND lower(rtrim(status, ' ')) IN ('scheduled', 'in progress', 'completed', 'cancelled')
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trip_id)
), good_tickets AS (
    SELECT ticket_id, customer_id, trip_id, cabin_id, price, purchase_date,
           lower(rtrim(status, ' ')) AS standing
    FROM operational_rows SEMI JOIN good_customers USING (customer_id)
    SEMI JOIN good_trips USING (trip_id) SEMI JOIN good_cabins USING (cabin_id)
    WHERE table_name = 'Tickets' AND ticket_id IS NOT NULL AND purchase_date IS NOT NULL
      AND price > 0 AND length(rtrim(seat_number, ' ')) <= 10
      AND standing IN ('active', 'used', 'cancelled', 'refunded', 'exchanged')
    QUALIFY row_id = least(min(row_id) OVER (PARTITION BY ticket_id),
                           min(row_id) OVER (PARTITION BY trip_id, cabin_id,
                                                          lower(rtrim(seat_number, ' '))))
), good_discounts AS (
    SELECT discount_id FROM operational_rows
    WHERE table_name = 'Discounts' AND length(rtrim(description, ' ')) <= 255
      AND discount_value > 0 AND end_date >= start_date
      AND lower(rtrim(discount_type, ' ')) IN ('percentage', 'fixed amount')
      AND lower(rtrim(applicable_to, ' ')) IN ('ticket', 'luggage', 'bundle', 'other')
), granted AS (
    SELECT ticket_id, discount_id, applied_value
    FROM operational_rows SEMI JOIN good_discounts USING (discount_id)
    WHERE table_name = 'TicketDiscounts' AND applied_value > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY ticket_id, discount_id)
), largest AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, discount_id
    FROM granted ORDER BY ticket_id, applied_value DESC, discount_id
)
SELECT ticket_id, customer_id, purchase_date,
       IF(standing = 'used', trip_date, NULL) AS boarding_date,
       IF(standing = 'used', departure_time, NULL) AS boarding_time,
       cabin_type_id, discount_id, price AS final_price, trip_id, trip_date,
       departure_time AS start_time_actual, bus_id, capacity, good_routes.*
FROM good_tickets
JOIN good_cabins USING (cabin_id)
JOIN good_trips USING (trip_id)
JOIN good_buses USING (bus_id)
JOIN good_routes USING (route_id)
LEFT JOIN largest USING (ticket_id)
WHERE standing IN ('active', 'used')

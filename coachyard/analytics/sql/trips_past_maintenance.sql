WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
    WHERE kind = 'maintenance'
), services AS (
    SELECT bus_id, record_id,
           try_cast(regexp_extract(form ->> 'maintenance_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS maintenance_date,
           try_cast(regexp_extract(form ->> 'next_maintenance_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS next_maintenance_date
    FROM forms
), last_serviced AS (
    SELECT DISTINCT ON (trip_id) trip_id, bus_id, trip_date, maintenance_date, next_maintenance_date
    FROM trips JOIN services USING (bus_id)
    WHERE maintenance_date <= trip_date
    ORDER BY trip_id, maintenance_date DESC, record_id DESC
)
SELECT *, (trip_date - next_maintenance_date)::INT AS days_overdue
FROM last_serviced
WHERE trip_date > next_maintenance_date

WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
    WHERE kind = 'insurance'
), policies AS (
    SELECT bus_id,
           try_cast(regexp_extract(form ->> 'start_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS starts,
           try_cast(regexp_extract(form ->> 'expiration_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS expires
    FROM forms
)
SELECT trip_id, trips.bus_id, trip_date, max(expires) FILTER (expires < trip_date) AS last_covered
FROM trips LEFT JOIN policies ON policies.bus_id = trips.bus_id AND starts < expires
WHERE trips.bus_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY trip_id, trips.bus_id, trip_date
HAVING count(*) FILTER (trip_date BETWEEN starts AND expires) = 0

WITH declared (kind, field, type, size, mandatory, fallback) AS (
    VALUES ('fuel', 'amount', 'number', 10, false, NULL),
           ('fuel', 'cost_per_gallon', 'number', 10, false, NULL),
           ('fuel', 'fuel_used', 'number', 10, false, NULL),
           ('mileage', 'miles_traveled', 'number', 10, true, NULL),
           ('mileage', 'record_date', 'date', NULL, true, '2018-02-28'),
           ('assignment', 'assigned_date', 'date', NULL, true, '2018-02-28'),
           ('maintenance', 'maintenance_date', 'date', NULL, true, NULL),
           ('maintenance', 'description', 'text', NULL, true, NULL),
           ('maintenance', 'cost', 'number', 10, true, NULL),
           ('maintenance', 'performed_by', 'text', 100, true, NULL),
           ('maintenance', 'next_maintenance_date', 'date', NULL, false, NULL),
           ('cleaning', 'cleaning_date', 'date', NULL, true, '2018-02-28'),
           ('cleaning', 'cleaner_name', 'text', 100, true, NULL),
           ('cleaning', 'cleaning_type', 'text', 9, true, 'Regular'),
           ('cleaning', 'cost', 'number', 10, true, '0'),
           ('insurance', 'provider', 'text', 100, true, NULL),
           ('insurance', 'policy_number', 'text', 50, true, NULL),
           ('insurance', 'coverage_amount', 'number', 15, true, NULL),
           ('insurance', 'premium_amount', 'number', 10, true, NULL),
           ('insurance', 'start_date', 'date', NULL, true, NULL),
           ('insurance', 'expiration_date', 'date', NULL, true, NULL),
           ('damage', 'description', 'text', NULL, true, NULL),
           ('damage', 'report_date', 'date', NULL, true, '2018-02-28'),
           ('damage', 'cost', 'number', 10, true, '0'),
           ('damage', 'repaired', 'flag', NULL, true, '0')
), forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
), cells AS (
    SELECT record_id, field, mandatory,
           if(field IN json_keys(form), form ->> field, fallback) AS sent,
           try_cast(regexp_extract(sent, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2))
               AS figure,
           try_cast(regexp_extract(sent, '^\d{4}-\d\d-\d\d$') AS DATE) AS dated,
           sent IS NOT NULL AND CASE type
               WHEN 'number' THEN (abs(figure) < (10 ** (size - 2))::BIGINT) IS NOT TRUE
               WHEN 'date' THEN dated IS NULL OR sent LIKE '0000%'
               WHEN 'flag' THEN sent NOT IN ('0', '1')
               ELSE length(rtrim(sent, ' ')) > size END AS unreadable
    FROM forms JOIN declared USING (kind)
), payloads AS (
    SELECT record_id, bool_or(unreadable) AS unreadable,
           bool_or(mandatory AND sent IS NULL) AS incomplete,
           bool_or(field = 'cost' AND figure < 0
                   OR figure <= 0 AND field IN ('cost_per_gallon', 'fuel_used', 'miles_traveled',
                                                'coverage_amount', 'premium_amount')
                   OR field = 'cleaning_type'
                      AND lower(rtrim(sent, ' ')) NOT IN ('regular', 'deep', 'emergency'))
           OR max(dated) FILTER (field IN ('next_maintenance_date', 'expiration_date'))
              <= max(dated) FILTER (field IN ('maintenance_date', 'start_date')) AS implausible,
           max(lower(rtrim(sent, ' '))) FILTER (field = 'policy_number') AS policy
    FROM cells
    GROUP BY record_id
), screened AS (
    SELECT record_id, kind,
           if(kind = 'assignment', driver_id || '/' || trip_id, policy) AS unique_key,
           CASE WHEN form IS NULL THEN 'malformed'
                WHEN unreadable THEN 'unreadable'
                WHEN incomplete OR kind = 'assignment' AND (driver_id IS NULL OR trip_id IS NULL)
                     OR kind NOT IN ('assignment', 'damage') AND bus_id IS NULL THEN 'missing'
                WHEN implausible OR kind = 'damage' AND coalesce(bus_id, luggage_id) IS NULL
                THEN 'check'
                WHEN kind <> 'assignment' AND bus_id IS NOT NULL
                     AND bus_id NOT IN (SELECT bus_id FROM buses)
                     OR kind IN ('assignment', 'mileage') AND trip_id IS NOT NULL
                     AND trip_id NOT IN (SELECT trip_id FROM trips) THEN 'reference' END AS fault
    FROM forms JOIN payloads USING (record_id)
)
SELECT record_id, kind,
       coalesce(fault, if(unique_key IS NULL
                          OR record_id = min(record_id) OVER (PARTITION BY kind, fault, unique_key),
                          'loaded', 'duplicate')) AS outcome
FROM screened

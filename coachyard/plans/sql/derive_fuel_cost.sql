WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
    WHERE kind = 'fuel'
)
SELECT record_id, bus_id,
       try_cast(regexp_extract(form ->> 'fuel_used', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS fuel_used,
       try_cast(regexp_extract(form ->> 'cost_per_gallon', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS cost_per_gallon,
       (fuel_used::DECIMAL(20, 2) * cost_per_gallon)::DECIMAL(21, 4) AS total_cost
FROM forms

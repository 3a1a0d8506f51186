WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
    WHERE kind = 'maintenance'
), typed AS (
    SELECT record_id, bus_id,
           try_cast(regexp_extract(form ->> 'maintenance_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS maintenance_date,
           try_cast(regexp_extract(form ->> 'cost', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS cost,
           if(length(rtrim(form ->> 'performed_by', ' ')) <= 100, form ->> 'performed_by', NULL)
               AS performed_by,
           try_cast(regexp_extract(form ->> 'next_maintenance_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS next_maintenance_date,
           form
    FROM forms
)
SELECT * EXCLUDE (form),
       if(form IS NULL, ['payload'], [
           name FOR name IN ['cost', 'maintenance_date', 'next_maintenance_date', 'performed_by']
           IF (form ->> name) IS NOT NULL AND (to_json(typed) ->> name) IS NULL
       ]) AS bad_fields
FROM typed

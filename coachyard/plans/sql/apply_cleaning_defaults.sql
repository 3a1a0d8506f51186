WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
    WHERE kind = 'cleaning'
), typed AS (
    SELECT record_id, bus_id, form,
           [name FOR name IN ['cleaning_date', 'cleaning_type', 'cost']
            IF name NOT IN json_keys(form)] AS omitted,
           try_cast(regexp_extract(form ->> 'cleaning_date', '^\d{4}-\d\d-\d\d$')
               .regexp_replace('^0000.*', '') AS DATE) AS given_date,
           try_cast(regexp_extract(form ->> 'cost', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS given_cost
    FROM forms
    WHERE form IS NOT NULL
)
SELECT record_id, bus_id,
       if('cleaning_date' IN omitted, DATE '2018-02-28', given_date) AS cleaning_date,
       form ->> 'cleaner_name' AS cleaner_name,
       if('cleaning_type' IN omitted, 'Regular', form ->> 'cleaning_type') AS cleaning_type,
       if('cost' IN omitted, 0, given_cost)::DECIMAL(10, 2) AS cost,
       len(omitted)::INT AS defaults_used
FROM typed

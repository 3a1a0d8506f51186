WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
), amounts AS (
    SELECT bus_id, kind,
           try_cast(regexp_extract(form ->> 'fuel_used', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2))::DECIMAL(20, 2) AS gallons,
           try_cast(regexp_extract(form ->> 'cost_per_gallon', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS price,
           try_cast(regexp_extract(form ->> 'cost', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS cost,
           try_cast(regexp_extract(form ->> 'premium_amount', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS premium
    FROM forms
)
SELECT bus_id,
       coalesce(sum(gallons * price) FILTER (kind = 'fuel' AND gallons > 0 AND price > 0), 0)
           ::DECIMAL(31, 4) AS fuel_cost,
       coalesce(sum(cost) FILTER (kind IN ('maintenance', 'cleaning', 'damage') AND cost > 0), 0)
           ::DECIMAL(20, 2) AS upkeep_cost,
       coalesce(sum(premium) FILTER (kind = 'insurance' AND premium > 0), 0)
           ::DECIMAL(20, 2) AS insurance_cost,
       try_cast((fuel_cost + upkeep_cost + insurance_cost)::DECIMAL(30, 2) AS DECIMAL(10, 2))
           AS total_cost
FROM buses LEFT JOIN amounts USING (bus_id)
GROUP BY bus_id

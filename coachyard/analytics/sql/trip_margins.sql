WITH forms AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*')) THEN payload
           END AS form
    FROM depot_records
), amounts AS (
    SELECT bus_id, trip_id, kind,
           try_cast(regexp_extract(form ->> 'fuel_used', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2))::DECIMAL(20, 2) AS gallons,
           try_cast(regexp_extract(form ->> 'cost_per_gallon', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS price,
           try_cast(regexp_extract(form ->> 'cost', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS cost,
           try_cast(regexp_extract(form ->> 'premium_amount', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS premium,
           try_cast(regexp_extract(form ->> 'miles_traveled', '^ *([+-]?\d+(\.\d+)?) *$', 1)
               AS DECIMAL(10, 2)) AS miles
    FROM forms
), fleet AS (
    SELECT bus_id, sum(miles) FILTER (kind = 'mileage' AND miles > 0) AS bus_miles,
           sum(greatest(0, CASE WHEN kind = 'fuel' AND gallons > 0 THEN gallons * price
                                WHEN kind IN ('maintenance', 'cleaning', 'damage') THEN cost
                                WHEN kind = 'insurance' THEN premium END))::DECIMAL(30, 2) AS spent
    FROM buses JOIN amounts USING (bus_id)
    GROUP BY bus_id
), legs AS (
    SELECT trip_id, sum(miles) AS miles,
           (100 * spent)::HUGEINT * (100 * sum(miles))::HUGEINT // (100 * bus_miles)::HUGEINT
               AS cents
    FROM amounts JOIN fleet USING (bus_id) SEMI JOIN trips USING (trip_id)
    WHERE kind = 'mileage' AND miles > 0
    GROUP BY trip_id, bus_id, spent, bus_miles
), costs AS (
    SELECT trip_id, sum(miles)::DECIMAL(20, 2) AS miles,
           (sum(cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS cost,
           (SELECT coalesce(sum(final_price), 0) FROM tickets
            WHERE tickets.trip_id = legs.trip_id)::DECIMAL(20, 2) AS revenue
    FROM legs
    GROUP BY trip_id
)
SELECT *, (revenue - cost)::DECIMAL(20, 2) AS margin FROM costs

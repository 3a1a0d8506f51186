WITH RECURSIVE sent AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'trips'
    QUALIFY count(*) FILTER (op IN ('I', 'U') AND year(trip_date) NOT IN (2016, 2017))
        OVER (PARTITION BY statement_id) = 0
), steps AS (
    SELECT change_id, statement_id, op, changed_at, username, trip_id,
           struct_pack(trip_id, trip_date, route_id, bus_id, start_time_actual) AS new_row,
           row_number() OVER (PARTITION BY trip_id ORDER BY changed_at, change_id) AS step
    FROM sent
    WHERE trip_id IS NOT NULL
), originals AS (
    SELECT trip_id,
           struct_pack(trip_id, trip_date, route_id, bus_id, start_time_actual) AS held
    FROM trips
), states AS (
    -- The row that each key holds after each of its changes, taken one at a time.
    SELECT trip_id, 0::BIGINT AS step, held
    FROM originals FULL JOIN (SELECT DISTINCT trip_id FROM steps) USING (trip_id)
    UNION ALL
    SELECT trip_id, steps.step,
           CASE WHEN op = 'I' AND held IS NULL THEN new_row
                WHEN op = 'U' AND held IS NOT NULL THEN new_row
                WHEN op <> 'D' THEN held END
    FROM states JOIN steps USING (trip_id)
    WHERE steps.step = states.step + 1
)
SELECT held.* FROM states
QUALIFY step = max(step) OVER (PARTITION BY trip_id) AND held IS NOT NULL

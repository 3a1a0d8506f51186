WITH RECURSIVE sent AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'buses'
), steps AS (
    SELECT change_id, statement_id, op, changed_at, username, bus_id,
           struct_pack(bus_id, brand, model, license_plate, capacity) AS new_row,
           row_number() OVER (PARTITION BY bus_id ORDER BY changed_at, change_id) AS step
    FROM sent
    WHERE bus_id IS NOT NULL
), originals AS (
    SELECT bus_id,
           struct_pack(bus_id, brand, model, license_plate, capacity) AS held
    FROM buses
), states AS (
    -- The row that each key holds after each of its changes, taken one at a time.
    SELECT bus_id, 0::BIGINT AS step, held
    FROM originals FULL JOIN (SELECT DISTINCT bus_id FROM steps) USING (bus_id)
    UNION ALL
    SELECT bus_id, steps.step,
           CASE WHEN op = 'I' AND held IS NULL THEN new_row
                WHEN op = 'U' AND held IS NOT NULL THEN new_row
                WHEN op <> 'D' THEN held END
    FROM states JOIN steps USING (bus_id)
    WHERE steps.step = states.step + 1
), applied AS (
    SELECT steps.* EXCLUDE (new_row), held AS was, if(op = 'D', NULL, new_row) AS now
    FROM steps JOIN states USING (bus_id)
    WHERE states.step = steps.step - 1 AND if(held IS NULL, op = 'I', op IN ('U', 'D'))
), compared AS (
    SELECT *, was.capacity <> now.capacity AS resized,
           [was.bus_id::TEXT, was.brand, was.model, was.license_plate, was.capacity::TEXT] AS olds,
           [now.bus_id::TEXT, now.brand, now.model, now.license_plate, now.capacity::TEXT] AS news
    FROM applied
), cells AS (
    SELECT *, ['bus_id', 'brand', 'model', 'license_plate', 'capacity'][n] AS column_name,
           resized OR bool_or(
               n < 5 AND lower(rtrim(olds[n], ' ')) IS DISTINCT FROM lower(rtrim(news[n], ' '))
           ) OVER (PARTITION BY change_id) AS differs
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n FROM compared)
), entries AS (
    SELECT *, 1 AS turn, 'I' AS audit_type, NULL AS old_value, news[n] AS new_value
    FROM cells WHERE op <> 'D'
    UNION ALL SELECT *, 2, 'U', olds[n], news[n] FROM cells WHERE op = 'U' AND differs
    UNION ALL SELECT *, 3, 'D', olds[n], NULL FROM cells WHERE op <> 'I'
)
SELECT row_number() OVER (ORDER BY changed_at, statement_id, turn, change_id, n) AS audit_id,
       audit_type, 'buses' AS table_name, column_name, bus_id::TEXT AS key_value,
       old_value, new_value, changed_at AS audit_date, username
FROM entries

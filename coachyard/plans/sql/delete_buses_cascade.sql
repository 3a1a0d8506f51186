WITH named AS (
    SELECT DISTINCT statement_id, bus_id FROM row_changes WHERE target_table = 'buses' AND op = 'D'
), gone AS (
    SELECT * FROM named SEMI JOIN buses USING (bus_id)
), effects AS (
    SELECT statement_id, 'named' AS effect FROM named
    UNION ALL SELECT statement_id, 'bus' FROM gone
    UNION ALL SELECT statement_id, 'trip' FROM gone JOIN trips USING (bus_id)
    UNION ALL SELECT statement_id, if(kind = 'fuel', 'fuel', 'record')
              FROM gone JOIN (SELECT DISTINCT * FROM depot_records) USING (bus_id)
              WHERE kind IN ('fuel', 'maintenance', 'cleaning', 'mileage', 'insurance', 'damage')
)
SELECT statement_id, count(*) FILTER (effect = 'bus') AS buses_removed,
       count(*) FILTER (effect = 'record') AS records_removed,
       count(*) FILTER (effect = 'trip') AS blocking_trips,
       count(*) FILTER (effect = 'fuel') AS blocking_fuel,
       blocking_trips + blocking_fuel = 0 AS accepted
FROM effects
GROUP BY statement_id

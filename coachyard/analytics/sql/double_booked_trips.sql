WITH bookings AS (
    SELECT resource, resource_id, trip_id,
           epoch(trip_date)::BIGINT + scheduled_start_time AS starts,
           epoch(trip_date + if(scheduled_end_time < scheduled_start_time, 1, 0))::BIGINT
               + scheduled_end_time AS ends
    FROM (SELECT 'bus_id' AS resource, bus_id AS resource_id, trip_id FROM trips
          UNION
          SELECT 'driver_id', driver_id, trip_id FROM depot_records WHERE kind = 'assignment')
    JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE resource_id IS NOT NULL AND starts IS NOT NULL AND ends IS NOT NULL
), queued AS (
    SELECT *, max([ends, trip_id]) OVER (
        PARTITION BY resource, resource_id ORDER BY starts, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy
    FROM bookings
)
SELECT resource, resource_id, trip_id, busy[2] AS clashes_with,
       least(ends, busy[1]) - starts AS overlap_seconds
FROM queued
WHERE starts < busy[1]

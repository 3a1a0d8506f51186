SELECT trip_id, if(repaired, DATE '2016-01-01', trip_date) AS trip_date, route_id, bus_id,
       start_time_actual, repaired
FROM (SELECT *, (year(trip_date) NOT IN (2016, 2017)) IS TRUE AS repaired FROM trips)

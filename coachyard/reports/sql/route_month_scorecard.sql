WITH runs AS (
    SELECT trip_id, route_id, date_trunc('month', trip_date)::DATE AS trip_month, capacity,
           greatest(floor(start_time_actual / 60) - floor(scheduled_start_time / 60), 0) AS delay,
           count(ticket_id) AS sold,
           count(ticket_id) FILTER (boarding_date IS NULL OR boarding_time IS NULL) AS missed,
           sum(final_price) AS takings
    FROM trips JOIN routes USING (route_id)
    LEFT JOIN buses USING (bus_id) LEFT JOIN tickets USING (trip_id)
    WHERE trip_date IS NOT NULL
    GROUP BY ALL
)
SELECT route_id, trip_month, count(*) AS trips, sum(sold)::BIGINT AS tickets_sold,
       sum(missed)::BIGINT AS no_shows, coalesce(sum(takings), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(capacity), 0)::BIGINT AS seats, sum(delay)::BIGINT AS delay_minutes,
       count(*) FILTER (10 * sold < capacity) AS underfilled_trips,
       CASE WHEN sum(capacity) > 0 THEN sum(sold) / sum(capacity) END AS load_ratio
FROM runs
GROUP BY route_id, trip_month

WITH driven AS (
    SELECT DISTINCT driver_id, trip_id FROM operational_rows
    WHERE table_name = 'DriverAssignments' AND trip_id IN (
        SELECT trip_id FROM operational_rows
        WHERE table_name = 'Trips' AND lower(rtrim(status, ' ')) = 'completed')
), trip_counts AS (
    SELECT driver_id, count(*) AS trips FROM driven GROUP BY driver_id
), ratings AS (
    SELECT driven.driver_id, count(*) AS reviews, avg(rating) AS mean_rating
    FROM driven JOIN operational_rows USING (trip_id)
    WHERE table_name = 'CustomerReviews' AND rating BETWEEN 1 AND 5
    GROUP BY driven.driver_id
), safety AS (
    SELECT driver_id, count(*) AS reports, avg(safety_score) AS mean_safety_score
    FROM operational_rows
    WHERE table_name = 'SafetyMetrics' AND safety_score BETWEEN 1 AND 100
    GROUP BY driver_id
)
SELECT row_id, driver_id, license_expiration > DATE '2018-02-28' AS license_valid,
       coalesce(trips, 0) AS trips_completed, coalesce(reviews, 0) AS reviews, mean_rating,
       coalesce(reports, 0) AS safety_reports, mean_safety_score
FROM operational_rows
LEFT JOIN trip_counts USING (driver_id)
LEFT JOIN ratings USING (driver_id)
LEFT JOIN safety USING (driver_id)
WHERE table_name = 'Drivers'

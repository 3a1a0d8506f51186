WITH RECURSIVE direct AS (
    SELECT DISTINCT city_state_id_origin AS origin_id, city_state_id_destination AS destination_id
    FROM routes JOIN trips USING (route_id)
    WHERE year(trip_date) IN (2016, 2017) AND city_state_id_origin <> city_state_id_destination
), walks AS (
    SELECT *, 1 AS legs FROM direct
    UNION
    SELECT walks.origin_id, direct.destination_id, legs + 1
    FROM walks JOIN direct ON direct.origin_id = walks.destination_id
    WHERE legs < (SELECT count(DISTINCT origin_id) FROM direct)
)
SELECT origin_id, destination_id, min(legs) AS legs
FROM walks
WHERE origin_id <> destination_id
GROUP BY ALL

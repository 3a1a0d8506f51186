SELECT driver_id, trip_id, count(DISTINCT record_id) AS records, min(record_id) AS first_record_id
FROM depot_records
WHERE kind = 'assignment'
GROUP BY ALL
HAVING records > 1

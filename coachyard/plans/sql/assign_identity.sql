SELECT record_id, kind,
       row_number() OVER (PARTITION BY kind ORDER BY sent_at, record_id) AS identity_id
FROM (SELECT DISTINCT * FROM depot_records)

WITH inserts AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'tickets' AND op = 'I'
), judged AS (
    SELECT statement_id,
           ticket_id IS NULL OR ticket_id IN (SELECT ticket_id FROM tickets)
           OR change_id > min(change_id) OVER (PARTITION BY ticket_id)
           OR final_price < 0 OR purchase_date > boarding_date
           OR purchase_time >= 86400 OR boarding_time >= 86400
           OR trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips)
           OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
               AS bad
    FROM inserts
)
SELECT statement_id, count(*) AS rows_sent, count(*) FILTER (bad) AS bad_rows,
       bad_rows = 0 AS accepted
FROM judged
GROUP BY statement_id

SELECT floor(purchase_time / 3600)::INT AS purchase_hour, count(*) AS missed_tickets_count
FROM tickets
WHERE customer_id IS NULL AND (boarding_date IS NULL OR boarding_time IS NULL)
GROUP BY ALL
ORDER BY missed_tickets_count DESC, purchase_hour NULLS FIRST

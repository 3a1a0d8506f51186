WITH RECURSIVE sent AS (
    SELECT DISTINCT change_id, statement_id, target_table, op, changed_at, final_price,
           CASE target_table WHEN 'tickets' THEN ticket_id WHEN 'trips' THEN trip_id
                             WHEN 'customers' THEN customer_id END AS id,
           count(*) FILTER (
               target_table = 'buses' OR op IN ('I', 'U') AND (
                   target_table = 'trips' AND year(trip_date) NOT IN (2016, 2017)
                   OR target_table = 'customers' AND length(rtrim(first_name, ' ')) > 20)
           ) OVER (PARTITION BY statement_id, target_table) = 0 AS accepted
    FROM row_changes
    WHERE target_table IN ('tickets', 'trips', 'buses', 'customers')
), steps AS (
    SELECT *,
           row_number() OVER (PARTITION BY target_table, id ORDER BY changed_at, change_id) AS step
    FROM sent
    WHERE accepted AND id IS NOT NULL
), originals AS (
    SELECT 'tickets' AS target_table, ticket_id AS id, true AS present, final_price AS price
    FROM tickets
    UNION ALL SELECT 'trips', trip_id, true, NULL FROM trips
    UNION ALL SELECT 'customers', customer_id, true, NULL FROM customers
), states AS (
    -- Whether each key is present, and at what price, after each of its changes.
    SELECT DISTINCT target_table, id, 0::BIGINT AS step, present IS TRUE AS present, price
    FROM steps LEFT JOIN originals USING (target_table, id)
    UNION ALL
    SELECT target_table, id, steps.step, op = 'I' OR present AND op <> 'D',
           if(op = 'I' AND NOT present, final_price, price)
    FROM states JOIN steps USING (target_table, id)
    WHERE steps.step = states.step + 1
), applied AS (
    SELECT change_id, true AS took_effect,
           target_table = 'tickets' AND op = 'U'
               AND coalesce(final_price, -1) <> coalesce(price, -1) AS kept
    FROM steps JOIN states USING (target_table, id)
    WHERE states.step = steps.step - 1 AND if(present, op IN ('U', 'D'), op = 'I')
)
SELECT statement_id, target_table, accepted, count(*) AS rows_sent,
       count(took_effect) AS rows_applied, count(*) FILTER (kept) AS prices_kept
FROM sent LEFT JOIN applied USING (change_id)
GROUP BY ALL

WITH RECURSIVE sent AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'tickets'
), steps AS (
    SELECT change_id, statement_id, op, changed_at, username, ticket_id,
           struct_pack(trip_id, purchase_date, final_price) AS new_row,
           row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS step
    FROM sent
    WHERE ticket_id IS NOT NULL
), originals AS (
    SELECT ticket_id,
           struct_pack(trip_id, purchase_date, final_price) AS held
    FROM tickets
), states AS (
    -- The row that each key holds after each of its changes, taken one at a time.
    SELECT ticket_id, 0::BIGINT AS step, held
    FROM originals FULL JOIN (SELECT DISTINCT ticket_id FROM steps) USING (ticket_id)
    UNION ALL
    SELECT ticket_id, steps.step,
           CASE WHEN op = 'I' AND held IS NULL THEN new_row
                WHEN op = 'U' AND held IS NOT NULL
                THEN struct_update(new_row, final_price := held.final_price)
                WHEN op <> 'D' THEN held END
    FROM states JOIN steps USING (ticket_id)
    WHERE steps.step = states.step + 1
), stages AS (
    SELECT true AS is_before, held.* FROM originals
    UNION ALL
    SELECT false, held.* FROM states QUALIFY step = max(step) OVER (PARTITION BY ticket_id)
)
SELECT route_id, year(purchase_date)::INT AS purchase_year,
       count(*) FILTER (is_before) AS tickets_before,
       coalesce(sum(final_price) FILTER (is_before), 0)::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (NOT is_before) AS tickets_after,
       coalesce(sum(final_price) FILTER (NOT is_before), 0)::DECIMAL(20, 2) AS revenue_after
FROM stages JOIN trips USING (trip_id)
WHERE route_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY ALL

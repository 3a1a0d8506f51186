WITH changes AS (
    SELECT DISTINCT *, op IN ('I', 'U') AS writes,
           CASE target_table WHEN 'tickets' THEN ticket_id WHEN 'trips' THEN trip_id
                WHEN 'buses' THEN bus_id ELSE customer_id END AS row_id,
           lower(rtrim(IF(target_table = 'buses', license_plate, email), ' ')) AS value
    FROM row_changes WHERE target_table IN ('tickets', 'trips', 'buses', 'customers')
), stored AS (
    SELECT 'buses' AS target_table, bus_id AS row_id, lower(rtrim(license_plate, ' ')) AS value
    FROM buses
    UNION ALL SELECT 'customers', customer_id, lower(rtrim(email, ' ')) FROM customers
    UNION ALL SELECT 'trips', trip_id, NULL FROM trips
    UNION ALL SELECT 'tickets', ticket_id, NULL FROM tickets
), claims AS (
    SELECT * FROM changes WHERE writes AND target_table IN ('buses', 'customers')
), taken AS (
    SELECT c.change_id FROM claims c JOIN stored o USING (target_table)
    WHERE c.value IS NOT DISTINCT FROM o.value AND c.row_id IS DISTINCT FROM o.row_id
    UNION
    SELECT c.change_id FROM claims c JOIN claims o USING (target_table)
    WHERE c.value IS NOT DISTINCT FROM o.value AND c.row_id IS DISTINCT FROM o.row_id
      AND (o.changed_at, o.change_id) < (c.changed_at, c.change_id)
), tested AS (
    SELECT change_id, statement_id, target_table, unnest(CASE target_table
        WHEN 'customers' THEN [IF(lower(rtrim(gender, ' ')) NOT IN ('m', 'f'), 5, NULL),
                               IF(change_id IN (FROM taken), 6, NULL),
                               IF(birth_date >= registration_date, 7, NULL),
                               IF(rtrim(first_name, ' ') = '', 8, NULL)]
        WHEN 'tickets' THEN [IF(final_price < 0, 9, NULL),
                             IF(purchase_date > boarding_date, 10, NULL),
                             IF(purchase_time > 86399, 11, NULL),
                             IF(boarding_time > 86399, 12, NULL)]
        WHEN 'trips' THEN [IF(year(trip_date) NOT IN (2016, 2017), 16, NULL),
                           IF(bus_id IS NULL, 17, NULL), IF(route_id IS NULL, 18, NULL)]
        ELSE [IF(capacity <= 0, 22, NULL), IF(change_id IN (FROM taken), 23, NULL)] END) AS rule
    FROM changes WHERE writes
), refused AS (
    SELECT statement_id, target_table, count(DISTINCT change_id) AS bad_rows,
           array_to_string(list_sort(list(DISTINCT rule)), ',') AS broken_rules
    FROM tested WHERE rule IS NOT NULL GROUP BY ALL
), played AS (
    SELECT change_id, (op = 'I') <> coalesce(
               last_value(IF(op = 'U', NULL, op = 'I') IGNORE NULLS) OVER (
                   PARTITION BY target_table, row_id ORDER BY changed_at, change_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               stored.row_id IS NOT NULL) AS applied
    FROM changes ANTI JOIN refused USING (statement_id, target_table)
    LEFT JOIN stored USING (target_table, row_id)
    WHERE changes.row_id IS NOT NULL AND op IN ('I', 'U', 'D')
)
SELECT statement_id, target_table, count(*) AS rows_sent, coalesce(bad_rows, 0) AS bad_rows,
       coalesce(broken_rules, '') AS broken_rules, refused.bad_rows IS NULL AS accepted,
       count(*) FILTER (applied) AS rows_applied
FROM changes LEFT JOIN refused USING (statement_id, target_table) LEFT JOIN played USING (change_id)
GROUP BY ALL

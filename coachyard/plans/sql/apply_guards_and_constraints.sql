WITH changes AS (
    SELECT DISTINCT *, op IN ('I', 'U') AS writes, lower(rtrim(email, ' ')) AS value,
           CASE target_table WHEN 'tickets' THEN ticket_id WHEN 'trips' THEN trip_id
                             WHEN 'customers' THEN customer_id END AS id
    FROM row_changes WHERE target_table IN ('tickets', 'trips', 'buses', 'customers')
), claims AS (
    SELECT * FROM changes WHERE writes AND target_table = 'customers'
), taken AS (
    SELECT c.change_id FROM claims c
    JOIN customers o ON c.value IS NOT DISTINCT FROM lower(rtrim(o.email, ' '))
    WHERE c.id IS DISTINCT FROM o.customer_id
    UNION
    SELECT c.change_id FROM claims c JOIN claims o ON c.value IS NOT DISTINCT FROM o.value
    WHERE c.id IS DISTINCT FROM o.id AND (o.changed_at, o.change_id) < (c.changed_at, c.change_id)
), tested AS (
    SELECT statement_id, target_table, unnest(CASE target_table
        WHEN 'customers' THEN [IF(lower(rtrim(gender, ' ')) NOT IN ('m', 'f'), 5, NULL),
                               IF(change_id IN (FROM taken), 6, NULL),
                               IF(birth_date >= registration_date, 7, NULL),
                               IF(rtrim(first_name, ' ') = '', 8, NULL)]
        WHEN 'tickets' THEN [IF(op = 'I' AND final_price < 0, 9, NULL),
                             IF(purchase_date > boarding_date, 10, NULL),
                             IF(purchase_time > 86399, 11, NULL),
                             IF(boarding_time > 86399, 12, NULL)]
        WHEN 'trips' THEN [IF(year(trip_date) NOT IN (2016, 2017), 16, NULL),
                           IF(bus_id IS NULL, 17, NULL), IF(route_id IS NULL, 18, NULL)]
        END) AS rule
    FROM changes WHERE writes
), broken AS (
    SELECT statement_id, target_table, array_to_string(list_sort(list(DISTINCT rule)), ',') AS rules
    FROM tested WHERE rule IS NOT NULL GROUP BY ALL
), verdicts AS (
    SELECT statement_id, target_table, rules, count(*) AS rows_sent,
           CASE WHEN target_table = 'buses' THEN 'read_only'
                WHEN bool_or(target_table = 'customers' AND writes
                             AND length(rtrim(first_name, ' ')) > 20) THEN 'first_name'
                WHEN rules IS NOT NULL THEN 'constraint' ELSE 'accepted' END AS verdict
    FROM changes LEFT JOIN broken USING (statement_id, target_table)
    GROUP BY statement_id, target_table, rules
), stored AS (
    SELECT 'tickets' AS target_table, ticket_id AS id, final_price AS price FROM tickets
    UNION ALL SELECT 'trips', trip_id, NULL FROM trips
    UNION ALL SELECT 'customers', customer_id, NULL FROM customers
), applied AS (
    -- A key is present after any insert and absent after any delete.
    SELECT changes.*, price
    FROM changes JOIN verdicts USING (statement_id, target_table)
    LEFT JOIN stored USING (target_table, id)
    WHERE verdict = 'accepted' AND changes.id IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY (op = 'I') <> coalesce(
        last_value(IF(op = 'U', NULL, op = 'I') IGNORE NULLS) OVER (
            PARTITION BY target_table, changes.id ORDER BY changed_at, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        stored.id IS NOT NULL)
), priced AS (
    -- A ticket has the price of its last applied insert, or else its stored one.
    SELECT statement_id, target_table,
           target_table = 'tickets' AND op = 'U' AND coalesce(final_price, -1) <> coalesce(
               last_value(IF(op = 'I', coalesce(final_price, -1), NULL) IGNORE NULLS) OVER (
                   PARTITION BY target_table, id ORDER BY changed_at, change_id),
               price, -1) AS kept
    FROM applied
)
SELECT statement_id, target_table, verdict, IF(verdict = 'constraint', rules, '') AS broken_rules,
       rows_sent, count(kept) AS rows_applied, count(*) FILTER (kept) AS prices_kept
FROM verdicts LEFT JOIN priced USING (statement_id, target_table)
GROUP BY ALL

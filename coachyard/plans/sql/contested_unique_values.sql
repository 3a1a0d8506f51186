WITH claims AS (
    SELECT 'customers' AS table_name, 6 AS rule_no, email AS typed, customer_id AS id,
           NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id
    FROM customers
    UNION ALL SELECT 'buses', 23, license_plate, bus_id, NULL, NULL FROM buses
    UNION ALL SELECT target_table, 6, email, customer_id, changed_at, change_id FROM row_changes
              WHERE target_table = 'customers' AND op IN ('I', 'U')
    UNION ALL SELECT target_table, 23, license_plate, bus_id, changed_at, change_id FROM row_changes
              WHERE target_table = 'buses' AND op IN ('I', 'U')
), in_turn AS (
    SELECT *, lower(rtrim(typed, ' ')) AS value, row_number() OVER by_value AS turn,
           first_value(id) OVER by_value AS first_id,
           first_value(change_id) OVER by_value AS first_change_id
    FROM claims
    WINDOW by_value AS (PARTITION BY table_name, lower(rtrim(typed, ' '))
                        ORDER BY changed_at NULLS FIRST, change_id, id)
)
SELECT table_name, rule_no, value, first_id, first_change_id,
       id AS rival_id, change_id AS rival_change_id
FROM in_turn
WHERE id IS DISTINCT FROM first_id
QUALIFY turn = min(turn) OVER (PARTITION BY table_name, value)

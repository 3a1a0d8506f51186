WITH RECURSIVE sent AS (
    SELECT DISTINCT * FROM row_changes WHERE target_table = 'customers'
    QUALIFY count(*) FILTER (op IN ('I', 'U') AND length(rtrim(first_name, ' ')) > 20)
        OVER (PARTITION BY statement_id) = 0
), steps AS (
    SELECT change_id, statement_id, op, changed_at, username, customer_id,
           struct_pack(first_name, last_name, birth_date, registration_date, email,
               gender, phone1, phone2, address_line1, address_line2, city_state_id) AS new_row,
           row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS step
    FROM sent
    WHERE customer_id IS NOT NULL
), originals AS (
    SELECT customer_id,
           struct_pack(first_name, last_name, birth_date, registration_date, email,
               gender, phone1, phone2, address_line1, address_line2, city_state_id) AS held
    FROM customers
), states AS (
    -- The row that each key holds after each of its changes, taken one at a time.
    SELECT customer_id, 0::BIGINT AS step, held
    FROM originals FULL JOIN (SELECT DISTINCT customer_id FROM steps) USING (customer_id)
    UNION ALL
    SELECT customer_id, steps.step,
           CASE WHEN op = 'I' AND held IS NULL THEN new_row
                WHEN op = 'U' AND held IS NOT NULL THEN new_row
                WHEN op <> 'D' THEN held END
    FROM states JOIN steps USING (customer_id)
    WHERE steps.step = states.step + 1
), applied AS (
    SELECT steps.* EXCLUDE (new_row), held AS was, if(op = 'D', NULL, new_row) AS now
    FROM steps JOIN states USING (customer_id)
    WHERE states.step = steps.step - 1 AND if(held IS NULL, op = 'I', op IN ('U', 'D'))
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY step) AS valid_to
    FROM (SELECT customer_id, step, changed_at AS valid_from, now FROM applied
          UNION ALL
          SELECT customer_id, 0, NULL, held FROM originals)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY step))::INT AS version_no,
       valid_from, valid_to, now.*
FROM periods
WHERE now IS NOT NULL

WITH purchases AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, purchase_date AS bought
    FROM operational_rows WHERE table_name = 'Tickets' ORDER BY ticket_id, row_id
), entries AS (
    SELECT table_name, payment_date AS day, amount::DECIMAL(31, 4) AS amount FROM operational_rows
    WHERE table_name = 'Payments' AND lower(rtrim(status, ' ')) IN ('completed', 'refunded')
    UNION ALL SELECT table_name, exchange_date, fee FROM operational_rows
    WHERE table_name = 'Exchanges'
    UNION ALL SELECT table_name, bought, additional_fee
    FROM operational_rows LEFT JOIN purchases USING (ticket_id) WHERE table_name = 'Luggage'
    UNION ALL SELECT table_name, refund_date, -amount FROM operational_rows
    WHERE table_name = 'Refunds' AND lower(rtrim(status, ' ')) = 'processed'
    UNION ALL SELECT table_name, payment_date, -amount FROM operational_rows
    WHERE table_name = 'Salaries'
    UNION ALL SELECT table_name, maintenance_date, -cost FROM operational_rows
    WHERE table_name = 'MaintenanceLogs'
    UNION ALL SELECT table_name, cleaning_date, -cost FROM operational_rows
    WHERE table_name = 'CleaningLogs'
    UNION ALL SELECT table_name, report_date, -cost FROM operational_rows
    WHERE table_name = 'Damages'
    UNION ALL SELECT table_name, start_date, -premium_amount FROM operational_rows
    WHERE table_name = 'Insurance'
    UNION ALL SELECT table_name, NULL, -(fuel_used::DECIMAL(20, 2) * cost_per_gallon)
    FROM operational_rows WHERE table_name = 'Fuel_Gas'
)
SELECT table_name, date_trunc('month', day)::DATE AS entry_month, count(*) AS entries,
       sum(amount)::DECIMAL(31, 4) AS net_amount
FROM entries
WHERE amount IS NOT NULL
GROUP BY ALL

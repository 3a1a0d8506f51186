WITH latest AS (
    SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC
), refunds AS (
    SELECT DISTINCT *, lower(rtrim(status, ' ')) = 'processed' AND amount IS NOT NULL AS processed
    FROM adjustments
    WHERE kind = 'refund'
), judged AS (
    SELECT adjustment_id, payment_id, [
        if(refunds.ticket_id <> latest.ticket_id, 'other_ticket', NULL),
        if(adjustment_date < payment_date, 'before_payment', NULL),
        if(processed AND latest.amount
               < sum(refunds.amount) FILTER (processed) OVER (PARTITION BY payment_id),
           'exceeds_payment', NULL)
    ] AS verdicts
    FROM refunds JOIN latest USING (payment_id)
)
SELECT adjustment_id, payment_id, [name FOR name IN verdicts IF name IS NOT NULL] AS findings
FROM judged
WHERE list_count(verdicts) > 0

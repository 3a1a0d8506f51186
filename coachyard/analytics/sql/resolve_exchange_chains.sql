WITH RECURSIVE links AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, new_ticket_id, coalesce(amount, 0) AS fee
    FROM adjustments
    WHERE kind = 'exchange' AND ticket_id <> new_ticket_id
    ORDER BY ticket_id, adjustment_id
), ending AS (
    -- Walks backwards from the tickets that were never exchanged, and so never enters a loop.
    SELECT ticket_id, new_ticket_id AS final_ticket_id, 1::BIGINT AS hops,
           fee::DECIMAL(20, 2) AS total_fee
    FROM links
    WHERE new_ticket_id NOT IN (SELECT ticket_id FROM links)
    UNION ALL
    SELECT links.ticket_id, final_ticket_id, hops + 1, total_fee + fee
    FROM links JOIN ending ON ending.ticket_id = links.new_ticket_id
)
SELECT ticket_id, final_ticket_id, hops, total_fee, hops IS NULL AS loops
FROM links LEFT JOIN ending USING (ticket_id)

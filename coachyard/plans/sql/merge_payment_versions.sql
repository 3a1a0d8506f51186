SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, updated_at DESC

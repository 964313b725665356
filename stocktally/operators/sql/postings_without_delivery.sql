-- Postings and reservations (repeats once) whose lot is NULL or missing.
SELECT a.allocation_id, a.kind, a.delivery_id, a.owner_id, a.allocation_date, a.qty, a.amount
FROM (SELECT DISTINCT * FROM allocations WHERE kind IN (37, 26)) a
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.delivery_id = a.delivery_id)

-- Postings (repeats once) whose line is missing, and whether the index lists the owner.
SELECT p.allocation_id, p.owner_id, p.delivery_id, p.allocation_date, p.amount,
       EXISTS (SELECT 1 FROM line_index i WHERE i.line_id = p.owner_id) AS in_index
FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p
WHERE NOT EXISTS (SELECT 1 FROM stock_lines s WHERE s.line_id = p.owner_id)

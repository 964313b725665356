-- Postings (repeats once) dated before the line they book.
SELECT p.allocation_id, p.owner_id, p.allocation_date, s.line_date,
       CAST(s.line_date - p.allocation_date AS INTEGER) AS days_early
FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p
JOIN stock_lines s ON s.line_id = p.owner_id
WHERE p.allocation_date < s.line_date

-- Allocation ids stored more than once, with the number of distinct rows per id.
SELECT a.allocation_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM allocations b WHERE b.allocation_id = a.allocation_id)) AS versions
FROM allocations a
GROUP BY a.allocation_id
HAVING count(*) > 1

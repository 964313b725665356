-- Postings (repeats once) entered more than lag_days after their booking date, in UTC dates.
SELECT allocation_id, owner_id, allocation_date, entered_at,
       CAST(CAST(timezone('UTC', entered_at) AS DATE) - allocation_date AS INTEGER) AS lag
FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p
WHERE allocation_date IS NOT NULL
  AND CAST(timezone('UTC', entered_at) AS DATE) - allocation_date > {lag_days}

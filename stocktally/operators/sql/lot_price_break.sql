-- Per lot the posting with the largest surplus of wrong over right prices from it on, the earliest on ties.
WITH tested AS (
    SELECT delivery_id, allocation_id, entered_at, CASE WHEN off THEN 1 ELSE 0 END AS off,
           row_number() OVER (PARTITION BY delivery_id ORDER BY entered_at, allocation_id) AS place
    FROM (SELECT t.*, a.entered_at FROM ({tested_postings}) t
          JOIN (SELECT DISTINCT allocation_id, entered_at FROM allocations) a USING (allocation_id))
    WHERE off IS NOT NULL
), weighed AS (
    SELECT *, sum(2 * off - 1) OVER (PARTITION BY delivery_id ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
              AS balance
    FROM tested
), best AS (
    SELECT * FROM weighed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY balance DESC, place) = 1
)
SELECT b.delivery_id, b.allocation_id AS break_id, b.entered_at AS break_at,
       (SELECT t.allocation_id FROM tested t WHERE t.delivery_id = b.delivery_id AND t.place = b.place - 1) AS previous_id,
       count(*) FILTER (t.place < b.place AND t.off = 1) AS off_before,
       count(*) FILTER (t.place < b.place AND t.off = 0) AS right_before,
       count(*) FILTER (t.place >= b.place AND t.off = 1) AS off_after,
       count(*) FILTER (t.place >= b.place AND t.off = 0) AS right_after
FROM best b JOIN tested t ON t.delivery_id = b.delivery_id
WHERE b.balance > 0
GROUP BY b.delivery_id, b.allocation_id, b.entered_at, b.place

-- The smallest posting id owned by the watermark line, 0 and not found when there is none.
WITH mark AS ({line_watermark})
SELECT m.watermark AS line_watermark,
       coalesce((SELECT min(a.allocation_id) FROM allocations a
                 WHERE a.kind = 37 AND a.owner_id = m.watermark), 0) AS allocation_watermark,
       EXISTS (SELECT 1 FROM allocations a WHERE a.kind = 37 AND a.owner_id = m.watermark) AS found
FROM mark m

-- Allocation watermark and found flag for every run date of a range.
WITH series AS ({line_watermark_series})
SELECT s.as_of, s.watermark AS line_watermark,
       coalesce((SELECT min(a.allocation_id) FROM allocations a
                 WHERE a.kind = 37 AND a.owner_id = s.watermark), 0) AS allocation_watermark,
       EXISTS (SELECT 1 FROM allocations a WHERE a.kind = 37 AND a.owner_id = s.watermark) AS found
FROM series s

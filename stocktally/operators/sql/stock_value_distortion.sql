-- Gap between booked amounts and lot prices per product and day, and its sum over all later days.
WITH gap AS (
    SELECT p.product_id, p.allocation_date AS day, sum(p.amount - p.qty * l.unit_price) AS gap
    FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p JOIN deliveries l ON l.delivery_id = p.delivery_id
    WHERE p.qty <> 0 AND p.allocation_date IS NOT NULL AND p.amount IS NOT NULL AND l.unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, day, CAST(round(gap, 4) AS DECIMAL(18, 4)) AS day_gap,
       CAST(round(coalesce((SELECT sum(o.gap) FROM gap o WHERE o.product_id IS NOT DISTINCT FROM g.product_id
                            AND o.day > g.day), 0), 4) AS DECIMAL(18, 4)) AS distortion
FROM gap g

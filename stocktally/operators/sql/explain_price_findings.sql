-- Every off-priced posting with the price corrections of its lot, counted one by one.
WITH posting AS (SELECT DISTINCT * FROM allocations WHERE kind = 37),
correction AS (SELECT * FROM posting WHERE subkind = 89 AND flag IN (16, 20))
SELECT p.allocation_id, p.delivery_id, CAST(round(p.amount - p.qty * l.unit_price, 4) AS DECIMAL(18, 4)) AS gap,
       (SELECT count(*) FROM correction c WHERE c.delivery_id = p.delivery_id AND c.entered_at > p.entered_at) AS later_corrections,
       (SELECT count(*) FROM correction c WHERE c.delivery_id = p.delivery_id AND c.entered_at <= p.entered_at) AS earlier_corrections,
       EXISTS (SELECT 1 FROM correction c WHERE c.delivery_id = p.delivery_id AND c.entered_at > p.entered_at) AS explained
FROM posting p JOIN deliveries l ON l.delivery_id = p.delivery_id
WHERE abs(p.qty) > 0.9 AND abs(p.amount - p.qty * l.unit_price) > 0.2 * abs(p.qty)

SELECT s.delivery_id,
       (SELECT d.delivery_code FROM deliveries d WHERE d.delivery_id = s.delivery_id) AS delivery_code,
       s.qty_received, s.qty_on_hand, CAST(i.issued AS DECIMAL(18,4)) AS issued,
       CAST(i.issued - (s.qty_received - s.qty_on_hand) AS DECIMAL(18,4)) AS difference
FROM lot_stock s, LATERAL (
    SELECT coalesce(sum(qty), 0) AS issued
    FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p WHERE p.delivery_id = s.delivery_id) i
WHERE round(i.issued, 3) <> round(s.qty_received - s.qty_on_hand, 3)

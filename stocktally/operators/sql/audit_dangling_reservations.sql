-- Reservations (repeats once) whose owner matches no order line; a NULL owner is reported.
SELECT r.allocation_id, r.owner_id, r.delivery_id,
       (SELECT pr.product_code FROM products pr WHERE pr.product_id = r.product_id) AS product_code,
       (SELECT d.delivery_code FROM deliveries d WHERE d.delivery_id = r.delivery_id) AS delivery_code
FROM (SELECT DISTINCT * FROM allocations WHERE kind = 26) r
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_line_id = r.owner_id)

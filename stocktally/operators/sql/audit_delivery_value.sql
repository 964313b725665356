-- Untouched lots whose current value differs from the initial value at two places.
SELECT d.delivery_id, d.delivery_code, d.delivery_date,
       (SELECT p.product_code FROM products p WHERE p.product_id = d.product_id) AS product_code,
       (SELECT w.warehouse_code FROM warehouses w WHERE w.warehouse_id = d.warehouse_id) AS warehouse_code,
       d.initial_value, d.current_value, d.qty, d.qty_received, d.qty_on_hand
FROM deliveries d
WHERE d.delivery_id > {min_delivery_id}
  AND round(d.initial_value, 2) <> round(d.current_value, 2)
  AND round(d.qty, 3) = round(d.qty_received, 3)
  AND round(d.qty, 3) = round(d.qty_on_hand, 3)

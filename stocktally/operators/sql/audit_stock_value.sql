-- Lots above the id floor whose current value is not on-hand quantity times the lot price at two places.
SELECT d.delivery_id, d.delivery_code,
       (SELECT p.product_code FROM products p WHERE p.product_id = d.product_id) AS product_code,
       (SELECT w.warehouse_code FROM warehouses w WHERE w.warehouse_id = d.warehouse_id) AS warehouse_code,
       d.qty_on_hand, d.unit_price, d.current_value,
       CAST(round(d.qty_on_hand * d.unit_price, 4) AS DECIMAL(18, 4)) AS expected_value,
       CAST(round(d.current_value - d.qty_on_hand * d.unit_price, 2) AS DECIMAL(18, 4)) AS difference
FROM deliveries d
WHERE d.delivery_id > {min_delivery_id}
  AND round(d.current_value, 2) <> round(d.qty_on_hand * d.unit_price, 2)

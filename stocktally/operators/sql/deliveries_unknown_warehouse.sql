-- Lots whose warehouse is NULL or not in the dictionary.
SELECT d.delivery_id, d.delivery_code, d.warehouse_id
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = d.warehouse_id)

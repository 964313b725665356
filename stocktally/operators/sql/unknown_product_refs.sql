-- Rows naming a product id the catalogue lacks.
SELECT 'deliveries' AS source_table, x.delivery_id AS row_id, x.product_id FROM deliveries x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'stock_lines', x.line_id, x.product_id FROM stock_lines x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'allocations', x.allocation_id, x.product_id FROM (SELECT DISTINCT * FROM allocations) x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'order_lines', x.order_line_id, x.product_id FROM order_lines x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)

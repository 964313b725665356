-- Per ledger table: rows, distinct rows, distinct non-NULL keys and NULL keys.
SELECT 'deliveries' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS rows_written,
       count(DISTINCT delivery_id) AS distinct_keys, count(*) - count(delivery_id) AS null_keys FROM deliveries
UNION ALL SELECT 'allocations', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM allocations)),
       count(DISTINCT allocation_id), count(*) - count(allocation_id) FROM allocations
UNION ALL SELECT 'stock_lines', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_lines)),
       count(DISTINCT line_id), count(*) - count(line_id) FROM stock_lines
UNION ALL SELECT 'stock_docs', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_docs)),
       count(DISTINCT doc_id), count(*) - count(doc_id) FROM stock_docs
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       count(DISTINCT product_id), count(*) - count(product_id) FROM products
UNION ALL SELECT 'warehouses', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouses)),
       count(DISTINCT warehouse_id), count(*) - count(warehouse_id) FROM warehouses
UNION ALL SELECT 'order_lines', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       count(DISTINCT order_line_id), count(*) - count(order_line_id) FROM order_lines
UNION ALL SELECT 'line_index', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM line_index)),
       count(DISTINCT line_id), count(*) - count(line_id) FROM line_index

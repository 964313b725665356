-- Lines whose header is missing.
SELECT s.line_id, s.doc_id, s.line_date, s.product_code
FROM stock_lines s
WHERE NOT EXISTS (SELECT 1 FROM stock_docs h WHERE h.doc_id = s.doc_id)

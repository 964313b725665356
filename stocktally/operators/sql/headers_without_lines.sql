-- Headers with no lines.
SELECT h.doc_id, h.doc_code, h.doc_date, h.subkind
FROM stock_docs h
WHERE NOT EXISTS (SELECT 1 FROM stock_lines s WHERE s.doc_id = h.doc_id)

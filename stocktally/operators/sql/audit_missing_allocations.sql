-- Live lines (header not cancelled, not a kit line, not a zero line) that no posting owns.
SELECT s.line_id, s.doc_id, h.doc_code, h.doc_date, s.product_code
FROM stock_lines s JOIN stock_docs h ON h.doc_id = s.doc_id
WHERE h.subkind <> 0 {date_scope}
  AND (s.flag & 4096) = 0
  AND NOT (abs(s.qty) <= 0.0001 AND abs(s.unit_price) <= 0.001)
  AND NOT EXISTS (SELECT 1 FROM allocations a WHERE a.kind = 37 AND a.owner_id = s.line_id)

-- Lines in scope whose distinct postings do not sum to the net value at two places.
WITH mark AS (
    SELECT coalesce((SELECT min(i.line_id) FROM line_index i
                     WHERE i.line_date = (SELECT max(j.line_date) FROM line_index j
                                          WHERE j.line_date < DATE '{cutoff}')), 0) AS watermark
), total AS (
    SELECT owner_id, sum(amount) AS postings_sum
    FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p
    GROUP BY owner_id
)
SELECT s.line_id, s.line_date,
       (SELECT h.doc_code FROM stock_docs h WHERE h.doc_id = s.doc_id) AS doc_code,
       s.net_value,
       (SELECT pr.product_code FROM products pr WHERE pr.product_id = s.product_id) AS product_code,
       CAST(t.postings_sum AS DECIMAL(18, 4)) AS postings_sum,
       CAST(round(t.postings_sum - s.net_value, 2) AS DECIMAL(18, 4)) AS difference
FROM stock_lines s JOIN total t ON t.owner_id = s.line_id CROSS JOIN mark m
WHERE s.kind <> 1 {line_scope}
  AND round(t.postings_sum, 2) <> round(s.net_value, 2)

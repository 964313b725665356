-- Findings and distinct product codes per check, every check listed.
WITH f AS ({all_findings})
SELECT c.check_id, c.check_order, count(f.check_id) AS findings, count(DISTINCT f.product_code) AS products
FROM (VALUES ('A1', 1), ('A2', 2), ('A3', 2), ('A4', 3), ('A5', 4), ('A6', 5)) c(check_id, check_order)
LEFT JOIN f ON f.check_id = c.check_id
GROUP BY c.check_id, c.check_order

-- Findings per check and exact product code.
WITH f AS ({all_findings})
SELECT check_id, product_code, count(*) AS findings FROM f GROUP BY check_id, product_code

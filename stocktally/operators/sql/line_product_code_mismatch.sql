-- Lines whose own product code is not the catalogue code; cosmetic when only case or outer spaces differ.
SELECT s.line_id, s.product_id, s.product_code AS line_code, p.product_code AS catalogue_code,
       coalesce(s.product_code IS NOT NULL AND p.product_code IS NOT NULL
                AND upper(regexp_replace(s.product_code, '^\s+|\s+$', '', 'g'))
                  = upper(regexp_replace(p.product_code, '^\s+|\s+$', '', 'g')), false) AS cosmetic
FROM stock_lines s JOIN products p ON p.product_id = s.product_id
WHERE s.product_code IS DISTINCT FROM p.product_code

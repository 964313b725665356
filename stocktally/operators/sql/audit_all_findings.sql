-- The six checks projected onto one findings table, duplicates kept.
WITH a1 AS ({delivery_value}), a2 AS ({issue_price}), a3 AS ({price_corrections}),
     a4 AS ({missing_allocations}), a5 AS ({line_totals}), a6 AS ({dangling_reservations})
SELECT 'A1' AS check_id, 1 AS check_order, delivery_id AS entity_id, CAST(NULL AS BIGINT) AS parent_id,
       CAST(NULL AS VARCHAR) AS doc_code, delivery_date AS ref_date, product_code, delivery_id,
       delivery_code, warehouse_code, initial_value AS expected, current_value AS actual,
       CAST(current_value - initial_value AS DECIMAL(18, 4)) AS difference
FROM a1
UNION ALL
SELECT 'A2', 2, allocation_id, NULL, doc_code, delivery_date, product_code, delivery_id, delivery_code,
       NULL, delivery_price, posting_price, CAST(posting_price - delivery_price AS DECIMAL(18, 4))
FROM a2
UNION ALL
SELECT 'A3', 2, correction_id, finding_id, correction_doc_code, NULL, NULL, delivery_id, NULL, NULL,
       correction_price, correction_amount, NULL
FROM a3
UNION ALL
SELECT 'A4', 3, line_id, NULL, doc_code, doc_date, product_code, NULL, NULL, NULL, NULL, NULL, NULL
FROM a4
UNION ALL
SELECT 'A5', 4, line_id, NULL, doc_code, line_date, product_code, NULL, NULL, NULL, net_value,
       postings_sum, difference
FROM a5
UNION ALL
SELECT 'A6', 5, allocation_id, NULL, NULL, NULL, product_code, delivery_id, delivery_code, NULL,
       NULL, NULL, NULL
FROM a6

-- Every price correction (subkind 89, flag exactly 16 or 20) on the lot of each issue-price finding.
WITH finding AS (
    {issue_price}
), correction AS (
    SELECT DISTINCT * FROM allocations WHERE kind = 37 AND subkind = 89 AND flag IN (16, 20)
)
SELECT f.allocation_id AS finding_id, c.allocation_id AS correction_id, c.delivery_id,
       (SELECT h.doc_code FROM stock_lines s JOIN stock_docs h ON h.doc_id = s.doc_id
        WHERE s.line_id = c.owner_id) AS correction_doc_code,
       c.amount AS correction_amount,
       (SELECT s.unit_price FROM stock_lines s WHERE s.line_id = c.owner_id) AS correction_price
FROM finding f JOIN correction c ON c.delivery_id = f.delivery_id

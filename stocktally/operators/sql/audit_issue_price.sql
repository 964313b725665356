-- Postings (repeats once) whose amount is more than 0.2 per unit away from qty times the lot price.
-- posting_price is amount / qty rounded half away from zero to 4 places, in exact integer arithmetic.
WITH posting AS (
    SELECT DISTINCT * FROM allocations WHERE kind = 37 {date_scope}
), off AS (
    SELECT p.allocation_id, p.owner_id, p.product_id, p.qty, p.amount,
           l.delivery_id, l.delivery_code, l.delivery_date, l.unit_price,
           CAST(round(p.amount * 10000) AS HUGEINT) AS a, CAST(round(p.qty * 10000) AS HUGEINT) AS q
    FROM posting p JOIN deliveries l ON l.delivery_id = p.delivery_id
    WHERE abs(p.qty) > 0.9 AND abs(p.amount - p.qty * l.unit_price) > 0.2 * abs(p.qty)
)
SELECT o.allocation_id,
       (SELECT h.doc_code FROM stock_lines s JOIN stock_docs h ON h.doc_id = s.doc_id
        WHERE s.line_id = o.owner_id) AS doc_code,
       o.delivery_id, o.delivery_code, o.delivery_date,
       CAST(CAST(sign(o.a) * sign(o.q) * ((abs(o.a) * 20000 + abs(o.q)) // (2 * abs(o.q))) AS DECIMAL(38, 0))
            * 0.0001 AS DECIMAL(18, 4)) AS posting_price,
       o.unit_price AS delivery_price,
       (SELECT pr.product_code FROM products pr WHERE pr.product_id = o.product_id) AS product_code
FROM off o

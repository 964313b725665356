-- Quantity and value of dangling reservations (repeats once) per lot.
WITH dangling AS (
    SELECT * FROM (SELECT DISTINCT * FROM allocations WHERE kind = 26) r
    WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_line_id = r.owner_id)
), per_lot AS (
    SELECT delivery_id, count(*) AS reservations, sum(qty) AS qty, sum(amount) AS amount
    FROM dangling GROUP BY delivery_id
)
SELECT t.delivery_id,
       (SELECT d.delivery_code FROM deliveries d WHERE d.delivery_id = t.delivery_id) AS delivery_code,
       t.reservations, CAST(t.qty AS DECIMAL(18, 4)) AS qty, CAST(t.amount AS DECIMAL(18, 4)) AS amount
FROM per_lot t

-- Dangling reservations compared with every open order line of their product, the best one kept.
WITH held AS (SELECT DISTINCT * FROM allocations WHERE kind = 26),
open_line AS (
    SELECT o.order_line_id, o.product_id,
           CAST(o.qty - coalesce((SELECT sum(h.qty) FROM held h WHERE h.owner_id = o.order_line_id), 0) AS DECIMAL(18, 4)) AS open_qty
    FROM order_lines o
)
SELECT d.allocation_id, d.owner_id, d.product_id, d.qty, o.order_line_id, o.open_qty
FROM held d LEFT JOIN open_line o ON o.product_id = d.product_id AND o.open_qty > 0
WHERE NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.order_line_id = d.owner_id)
QUALIFY row_number() OVER (PARTITION BY d.allocation_id
                           ORDER BY abs(o.open_qty - d.qty), abs(o.order_line_id - d.owner_id), o.order_line_id) = 1

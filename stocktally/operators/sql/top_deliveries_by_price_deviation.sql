-- The twenty lots with the largest total absolute gap over off-priced postings.
WITH t AS ({tested_postings}), per_lot AS (
    SELECT delivery_id, count(*) AS off, CAST(round(sum(abs(amount - qty * unit_price)), 4) AS DECIMAL(18, 4)) AS abs_gap
    FROM t WHERE off GROUP BY delivery_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY abs_gap DESC, delivery_id) AS INTEGER) AS rank, * FROM per_lot
)
SELECT r.rank, r.delivery_id, (SELECT d.delivery_code FROM deliveries d WHERE d.delivery_id = r.delivery_id) AS delivery_code,
       r.off, r.abs_gap
FROM ranked r WHERE r.rank <= 20

-- Stock at each month end of the range, worked back from the stock cards lot by lot.
WITH month_end AS (
    SELECT CAST(last_day(m) AS DATE) AS day FROM range(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH) r(m)
), lot AS (
    SELECT d.delivery_id, d.product_id, d.warehouse_id, d.delivery_date, d.unit_price, s.qty_on_hand
    FROM deliveries d JOIN lot_stock s ON s.delivery_id = d.delivery_id
    WHERE d.delivery_date IS NOT NULL AND d.unit_price IS NOT NULL AND s.qty_on_hand IS NOT NULL
), posting AS (
    SELECT DISTINCT * FROM allocations WHERE kind = 37 AND qty <> 0 AND amount IS NOT NULL AND allocation_date IS NOT NULL
), state AS (
    SELECT m.day, l.delivery_id, any_value(l.product_id) AS product_id, any_value(l.warehouse_id) AS warehouse_id,
           any_value(l.unit_price) AS unit_price, any_value(l.qty_on_hand) AS left_now,
           coalesce(sum(p.qty), 0) AS left_later, coalesce(sum(p.amount), 0) AS booked_later
    FROM month_end m JOIN lot l ON l.delivery_date <= m.day
    LEFT JOIN posting p ON p.delivery_id = l.delivery_id AND p.allocation_date > m.day
    GROUP BY m.day, l.delivery_id
), report AS (
    SELECT day AS month_end, product_id, warehouse_id, CAST(sum(left_now + left_later) AS DECIMAL(18, 4)) AS qty,
           CAST(round(sum(CAST(left_now + left_later AS DECIMAL(18, 4)) * unit_price), 4) AS DECIMAL(18, 4)) AS value_by_lots,
           CAST(round(sum(left_now * unit_price + booked_later), 4) AS DECIMAL(18, 4)) AS value_by_postings
    FROM state GROUP BY ALL
)
SELECT *, CAST(value_by_postings - value_by_lots AS DECIMAL(18, 4)) AS gap FROM report

-- Sets of one to three circumstances of tested postings, with their share of wrong prices over that of all postings.
WITH tested AS (
    SELECT row_number() OVER () AS n, abs(p.amount - p.qty * l.unit_price) > 0.2 * abs(p.qty) AS off, p.*, l.warehouse_id
    FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p JOIN deliveries l USING (delivery_id)
    WHERE abs(p.qty) > 0.9 AND p.amount IS NOT NULL AND l.unit_price IS NOT NULL
), circumstance AS (
    SELECT n, off, unnest([
        'corrected=' || (delivery_id IN (SELECT c.delivery_id FROM allocations c WHERE c.kind = 37 AND c.subkind = 89
                                         AND c.flag IN (16, 20) AND c.delivery_id IS NOT NULL)),
        'deleted=' || NOT EXISTS (SELECT 1 FROM stock_lines s WHERE s.line_id = t.owner_id),
        'late=' || coalesce(CAST(date_diff('day', allocation_date, CAST(entered_at AS DATE)) > {lag_days} AS VARCHAR), 'null'),
        'subkind=' || coalesce(CAST((SELECT h.subkind FROM stock_lines s JOIN stock_docs h USING (doc_id)
                                     WHERE s.line_id = t.owner_id) AS VARCHAR), 'null'),
        'warehouse=' || coalesce(CAST(warehouse_id AS VARCHAR), 'null'),
        'weekday=' || isodow(CAST(entered_at AS DATE))]) AS c
    FROM tested t
), sets AS (
    SELECT off, c AS c1, NULL AS c2, NULL AS c3 FROM circumstance
    UNION ALL
    SELECT a.off, a.c, b.c, NULL FROM circumstance a JOIN circumstance b ON a.n = b.n AND a.c < b.c
    UNION ALL
    SELECT a.off, a.c, b.c, d.c FROM circumstance a JOIN circumstance b ON a.n = b.n AND a.c < b.c
    JOIN circumstance d ON d.n = b.n AND b.c < d.c
)
SELECT c1, c2, c3, count(*) AS tested, count(*) FILTER (WHERE off) AS off,
       count(*) FILTER (WHERE off) / count(*) / (SELECT nullif(avg(CAST(off AS INTEGER)), 0) FROM tested) AS lift
FROM sets GROUP BY c1, c2, c3

-- Lines missing from the index, index rows without a line, and differing dates.
SELECT coalesce(s.line_id, i.line_id) AS line_id,
       CASE WHEN i.line_id IS NULL THEN 'missing_from_index'
            WHEN s.line_id IS NULL THEN 'not_in_lines'
            ELSE 'date_differs' END AS issue,
       s.line_date, i.line_date AS index_date
FROM stock_lines s FULL OUTER JOIN line_index i ON i.line_id = s.line_id
WHERE i.line_id IS NULL OR s.line_id IS NULL OR s.line_date IS DISTINCT FROM i.line_date

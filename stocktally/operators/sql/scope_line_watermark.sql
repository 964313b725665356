-- The smallest line id on the previous active date, 0 when there is none.
WITH prev AS (
    SELECT DATE '{cutoff}' AS cutoff,
           (SELECT max(line_date) FROM line_index WHERE line_date < DATE '{cutoff}') AS previous_date
)
SELECT cutoff, previous_date,
       coalesce((SELECT min(i.line_id) FROM line_index i WHERE i.line_date = prev.previous_date), 0) AS watermark
FROM prev

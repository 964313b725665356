-- Previous active date and line watermark for every run date of a range.
WITH night AS (
    SELECT CAST(d AS DATE) AS as_of, CAST(d AS DATE) - {days_back} AS cutoff
    FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), prev AS (
    SELECT as_of, cutoff,
           (SELECT max(i.line_date) FROM line_index i WHERE i.line_date < night.cutoff) AS previous_date
    FROM night
)
SELECT as_of, cutoff, previous_date,
       coalesce((SELECT min(i.line_id) FROM line_index i WHERE i.line_date = prev.previous_date), 0) AS watermark
FROM prev

-- The latest line date strictly before the cutoff.
SELECT DATE '{cutoff}' AS cutoff,
       (SELECT max(line_date) FROM line_index WHERE line_date < DATE '{cutoff}') AS previous_date

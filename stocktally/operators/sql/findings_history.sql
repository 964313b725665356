-- First and last night, and number of nights, each finding identity was seen in.
WITH runs AS ({findings_by_night})
SELECT check_id, entity_id, parent_id, min(as_of) AS first_seen, max(as_of) AS last_seen,
       count(DISTINCT as_of) AS runs_seen, max(as_of) = DATE '{last}' AS open
FROM runs GROUP BY check_id, entity_id, parent_id

-- One row per allocation id: the extract without exact repeats.
SELECT DISTINCT * FROM allocations

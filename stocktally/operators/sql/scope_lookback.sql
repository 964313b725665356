-- Distinct allocation rows dated on or after the cutoff.
SELECT DISTINCT * FROM allocations WHERE allocation_date >= DATE '{cutoff}'

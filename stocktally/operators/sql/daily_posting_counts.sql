-- Per booking date: postings (each id once) entered within lag_days, later, and the on-time value.
WITH p AS (
    SELECT DISTINCT allocation_id, allocation_date, amount,
           CAST(timezone('UTC', entered_at) AS DATE) - allocation_date <= {lag_days} AS on_time
    FROM allocations WHERE kind = 37 AND allocation_date IS NOT NULL
)
SELECT allocation_date, count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE NOT on_time) AS late,
       CAST(sum(amount) FILTER (WHERE on_time) AS DECIMAL(18, 4)) AS on_time_amount
FROM p GROUP BY allocation_date

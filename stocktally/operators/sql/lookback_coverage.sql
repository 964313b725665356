-- For each lag between a finding's date and its entry: findings entered in time, and those missed.
WITH finding AS (
    SELECT greatest(date_diff('day', p.allocation_date, CAST(p.entered_at AT TIME ZONE 'UTC' AS DATE)), 0) AS lag,
           p.allocation_date IS NULL AS undated, abs(p.amount - p.qty * l.unit_price) AS gap
    FROM (SELECT DISTINCT * FROM allocations WHERE kind = 37) p JOIN deliveries l ON l.delivery_id = p.delivery_id
    WHERE abs(p.qty) > 0.9 AND abs(p.amount - p.qty * l.unit_price) > 0.2 * abs(p.qty)
)
SELECT CAST(d.lag AS INTEGER) AS days_back, count(*) FILTER (NOT undated AND f.lag <= d.lag) AS caught,
       count(*) FILTER (undated OR f.lag > d.lag) AS missed,
       CAST(round(coalesce(sum(f.gap) FILTER (undated OR f.lag > d.lag), 0), 4) AS DECIMAL(18, 4)) AS missed_gap
FROM (SELECT DISTINCT lag FROM finding WHERE NOT undated) d, finding f
GROUP BY d.lag

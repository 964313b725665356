-- The ten product codes with the most findings, ties by code.
WITH f AS ({all_findings}), per_code AS (
    SELECT product_code, count(*) AS findings FROM f WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY findings DESC, product_code) AS INTEGER) AS rank, product_code, findings
    FROM per_code) r
WHERE rank <= 10

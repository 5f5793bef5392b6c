-- Hires per department and month with the running total.
WITH h AS (SELECT metadata['department'] AS department, CAST(date_trunc('month', join_date) AS DATE) AS month, count(*) AS hires
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND join_date IS NOT NULL GROUP BY 1, 2)
SELECT department, month, hires,
       CAST(sum(hires) OVER (PARTITION BY department ORDER BY month) AS BIGINT) AS cumulative_hires
FROM h

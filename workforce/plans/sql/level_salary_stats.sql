-- Salary statistics per parsed job level, with the lower median.
WITH f AS (SELECT *, metadata['department'] AS dept,
         CASE WHEN regexp_full_match(trim(metadata['level']), '[+-]?[0-9]+') THEN TRY_CAST(trim(metadata['level']) AS INTEGER) END AS level
  FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT level, count(*) AS employee_count, avg(salary) AS avg_salary, min(salary) AS min_salary,
       quantile_disc(salary, 0.5) AS median_salary, max(salary) AS max_salary
FROM f GROUP BY level

-- Salary rank, percentile, department mean and distance from it.
WITH c AS (SELECT id, name, metadata['department'] AS department, salary FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT id, name, department, salary,
       CAST(rank() OVER w AS INTEGER) AS rank_in_dept,
       coalesce(percent_rank() OVER w, 0.0) AS salary_percentile,
       avg(salary) OVER (PARTITION BY department) AS dept_avg_salary,
       (salary - avg(salary) OVER (PARTITION BY department)) / NULLIF(avg(salary) OVER (PARTITION BY department), 0) AS salary_vs_dept_avg
FROM c WINDOW w AS (PARTITION BY department ORDER BY salary DESC)

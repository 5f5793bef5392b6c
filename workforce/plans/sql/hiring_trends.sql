-- Hires and mean salary per year and month of joining.
SELECT CAST(year(join_date) AS INTEGER) AS join_year, CAST(month(join_date) AS INTEGER) AS join_month,
       count(*) AS hires_that_month, avg(salary) AS avg_salary_for_hires
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST

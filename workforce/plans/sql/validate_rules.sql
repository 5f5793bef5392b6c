-- Violations of the age and salary range rules.
SELECT 'age_range' AS rule, count(*) FILTER (WHERE NOT coalesce(age BETWEEN 18 AND 80, false)) AS violations, count(*) AS checked FROM employees
UNION ALL
SELECT 'salary_range', count(*) FILTER (WHERE NOT coalesce(salary BETWEEN 30000 AND 200000 AND NOT isnan(salary), false)), count(*) FROM employees

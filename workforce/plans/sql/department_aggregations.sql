-- Per-department statistics over complete rows.
SELECT metadata['department'] AS department, count(*) AS employee_count, avg(salary) AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary,
       CAST(sum(projects_completed) AS BIGINT) AS total_projects, avg(satisfaction_score) AS avg_satisfaction
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
GROUP BY 1 ORDER BY 1 NULLS FIRST

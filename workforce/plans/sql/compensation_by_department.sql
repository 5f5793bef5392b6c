-- Salary plus bonus per department with bonus coverage.
WITH c AS (SELECT metadata['department'] AS department, salary::DOUBLE AS salary,
                  CASE WHEN bonus IS NULL OR isnan(bonus) THEN 0.0 ELSE bonus::DOUBLE END AS b, bonus
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT department, count(*) AS employee_count, sum(salary) AS total_salary, sum(b) AS total_bonus,
       avg(salary + b) AS avg_total_compensation, count(bonus) / count(*) AS bonus_coverage
FROM c GROUP BY department

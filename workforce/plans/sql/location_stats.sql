-- Head count, mean salary and satisfaction per office location with its city and country.
WITH s AS (SELECT metadata['location'] AS location, count(*) AS employee_count, avg(salary) AS avg_salary,
                  avg(satisfaction_score) AS avg_satisfaction
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) GROUP BY 1)
SELECT s.location, l.city, l.country, s.employee_count, s.avg_salary, s.avg_satisfaction
FROM s LEFT JOIN locations l ON s.location = l.location

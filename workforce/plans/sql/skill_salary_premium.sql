-- Mean salary of rows listing each skill against all other complete rows.
WITH c AS (SELECT row_number() OVER () AS r, salary::DOUBLE AS salary, skills FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
t AS (SELECT count(*) AS n, sum(salary) AS s FROM c),
k AS (SELECT DISTINCT r, salary, unnest(list_filter(skills, lambda x: x IS NOT NULL)) AS skill FROM c)
SELECT skill, count(*) AS employees_with, avg(k.salary) AS avg_salary_with,
       (any_value(t.s) - sum(k.salary)) / NULLIF(any_value(t.n) - count(*), 0) AS avg_salary_without,
       avg(k.salary) - (any_value(t.s) - sum(k.salary)) / NULLIF(any_value(t.n) - count(*), 0) AS premium
FROM k, t GROUP BY skill

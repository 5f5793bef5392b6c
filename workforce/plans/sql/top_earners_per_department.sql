-- The three highest-paid distinct complete rows per department.
WITH d AS (SELECT DISTINCT id, name, age, salary, is_active, join_date, last_login, rating, skills,
                  list_sort(map_entries(metadata)) AS m, metadata['department'] AS department, address, bonus,
                  projects_completed, satisfaction_score
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY salary DESC, id, last_login DESC NULLS LAST) AS rank FROM d)
SELECT department, CAST(rank AS INTEGER) AS rank, id, name, salary FROM r WHERE rank <= 3

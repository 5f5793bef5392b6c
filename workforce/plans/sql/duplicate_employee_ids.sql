-- Ids delivered more than once, with row and version counts.
SELECT id, count(*) AS row_count,
       count(DISTINCT (name, age, salary, is_active, join_date, last_login, rating, skills,
                       list_sort(map_entries(metadata)), address, bonus, projects_completed, satisfaction_score)) AS versions
FROM employees WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1

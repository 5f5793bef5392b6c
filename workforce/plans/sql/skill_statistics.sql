-- Per skill occurrence: count, mean salary and the departments using it.
WITH o AS (SELECT unnest(skills) AS skill, salary, metadata['department'] AS department FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT skill, count(*) AS skill_count, avg(salary) AS avg_salary_for_skill,
       coalesce(list_sort(list_distinct(list(department) FILTER (WHERE department IS NOT NULL))), []) AS departments_using_skill
FROM o GROUP BY skill ORDER BY skill_count DESC, skill NULLS FIRST

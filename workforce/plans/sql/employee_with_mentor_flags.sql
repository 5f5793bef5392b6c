-- Complete enriched rows; the first two by projects (id breaks ties) flagged when above 25 projects.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
WITH c AS (SELECT *, name || ' User' AS full_name,
       CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult' WHEN age < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
       CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_category,
       (projects_completed > 20 AND satisfaction_score > 7.0) AS is_high_performer
       FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT * EXCLUDE (rn), (rn <= 2 AND coalesce(projects_completed > 25, false)) AS is_senior_employee
FROM (SELECT *, row_number() OVER (ORDER BY projects_completed DESC NULLS LAST, id) AS rn FROM c)
)

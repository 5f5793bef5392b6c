-- Every row with display name, age group, salary category and performer flag.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
SELECT *,
       name || ' User' AS full_name,
       CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult' WHEN age < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
       CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_category,
       (projects_completed > 20 AND satisfaction_score > 7.0) AS is_high_performer
FROM employees
)

-- Complete enriched rows with department, level and location lifted out of the map.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
SELECT id, name, age, salary, is_active, join_date, last_login, rating, skills, address, bonus,
       projects_completed, satisfaction_score,
       name || ' User' AS full_name,
       CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult' WHEN age < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
       CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_category,
       (projects_completed > 20 AND satisfaction_score > 7.0) AS is_high_performer,
       metadata['department'] AS dept,
       CASE WHEN regexp_full_match(trim(metadata['level']), '[+-]?[0-9]+') THEN TRY_CAST(trim(metadata['level']) AS INTEGER) END AS level,
       metadata['location'] AS location
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
)

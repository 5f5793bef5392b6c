-- Each department's top contributor above 25 projects (lowest id on ties) paired with its underperformers.
WITH c AS (SELECT *, metadata['department'] AS department FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
m AS (
  SELECT department, arg_max(id, (projects_completed, -id)) AS mentor_id, max(projects_completed) AS p
  FROM c WHERE department IS NOT NULL AND projects_completed IS NOT NULL GROUP BY department
)
SELECT DISTINCT c.department, m.mentor_id, c.id AS mentee_id
FROM c JOIN m ON c.department = m.department
WHERE m.p > 25 AND (c.projects_completed < 5 OR c.satisfaction_score < 4.0) AND c.id <> m.mentor_id

-- The first two complete rows by projects (id breaks ties), kept when above 25 projects.
SELECT id, name, projects_completed FROM (
  SELECT * FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
  ORDER BY projects_completed DESC NULLS LAST, id ASC LIMIT 2
) WHERE projects_completed > 25

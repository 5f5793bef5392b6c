-- Skill occurrences per department and their share of the department's occurrences.
WITH o AS (SELECT metadata['department'] AS department, unnest(skills) AS skill FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
k AS (SELECT department, skill, count(*) AS occurrences FROM o WHERE skill IS NOT NULL GROUP BY 1, 2)
SELECT department, skill, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY department) AS share FROM k

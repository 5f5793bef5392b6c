-- The three most listed skills per department.
WITH o AS (SELECT metadata['department'] AS department, unnest(skills) AS skill FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
k AS (SELECT department, skill, count(*) AS occurrences FROM o WHERE skill IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY occurrences DESC, skill) AS rank FROM k)
SELECT department, CAST(rank AS INTEGER) AS rank, skill, occurrences FROM r WHERE rank <= 3

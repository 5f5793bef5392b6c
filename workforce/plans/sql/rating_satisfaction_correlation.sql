-- Pearson correlation of rating and satisfaction per department.
WITH c AS (SELECT metadata['department'] AS department, rating::DOUBLE AS x, satisfaction_score::DOUBLE AS y
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND rating IS NOT NULL AND satisfaction_score IS NOT NULL)
SELECT department, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS correlation
FROM c GROUP BY department

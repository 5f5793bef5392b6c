-- Salary against the lower median of the same department and level.
WITH f AS (SELECT *, metadata['department'] AS dept,
         CASE WHEN regexp_full_match(trim(metadata['level']), '[+-]?[0-9]+') THEN TRY_CAST(trim(metadata['level']) AS INTEGER) END AS level
  FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
g AS (SELECT dept, level, quantile_disc(salary, 0.5) AS level_median FROM f WHERE dept IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2)
SELECT f.id, f.dept, f.level, f.salary, g.level_median, f.salary::DOUBLE / NULLIF(g.level_median, 0)::DOUBLE AS compa_ratio
FROM f JOIN g ON f.dept = g.dept AND f.level = g.level

-- Complete rows whose salary lies outside the 1.5 IQR fence of their department and level.
WITH f AS (
  SELECT id, metadata['department'] AS dept,
         CASE WHEN regexp_full_match(trim(metadata['level']), '[+-]?[0-9]+') THEN TRY_CAST(trim(metadata['level']) AS INTEGER) END AS level,
         salary
  FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
b AS (SELECT dept, level, quantile_disc(salary, 0.25)::DOUBLE AS q1, quantile_disc(salary, 0.75)::DOUBLE AS q3
      FROM f WHERE dept IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2)
SELECT f.id, f.dept, f.level, f.salary, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM f JOIN b ON f.dept = b.dept AND f.level = b.level
WHERE f.salary < q1 - 1.5 * (q3 - q1) OR f.salary > q3 + 1.5 * (q3 - q1)

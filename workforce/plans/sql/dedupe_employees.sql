-- One row per id: latest login, then highest salary (NaN and NULL lowest), then smallest name.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_login DESC NULLS LAST,
         CASE WHEN isnan(salary) THEN NULL ELSE salary END DESC NULLS LAST, name ASC NULLS LAST,
         -- then column by column, the greater value first: NaN below every number, NULL below all
         age DESC NULLS LAST, salary IS NULL, is_active DESC NULLS LAST, join_date DESC NULLS LAST, rating DESC NULLS LAST,
         list_transform(skills, lambda x: {'some': x IS NOT NULL, 'x': coalesce(x, '')}) DESC NULLS LAST,
         list_transform(list_sort(map_entries(metadata)), lambda e: {'k': e.key, 'some': e.value IS NOT NULL, 'x': coalesce(e.value, '')}) DESC NULLS LAST,
         address IS NULL, address.street DESC NULLS LAST, address.city DESC NULLS LAST, address.zip_code DESC NULLS LAST,
         bonus IS NULL, isnan(bonus), bonus DESC, projects_completed DESC NULLS LAST,
         satisfaction_score IS NULL, isnan(satisfaction_score), satisfaction_score DESC) AS rn
  FROM employees WHERE id IS NOT NULL)
WHERE rn = 1
)

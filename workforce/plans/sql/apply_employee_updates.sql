-- Current record of every employee after replaying the change feed over the snapshot.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_change_at AT TIME ZONE 'UTC' AS last_change_at) FROM (
WITH c AS (SELECT * FROM (SELECT * REPLACE (lower(regexp_replace(op, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS op)
  FROM (SELECT DISTINCT * FROM employee_updates)) WHERE op IN ('upsert', 'delete') ),
s AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER w AS seg,
             row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) AS from_end
      FROM c WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at, update_id)),
f AS (SELECT employee_id,
             max(seg) AS seg, arg_max(op, (changed_at, update_id)) AS last_op, max(changed_at) AS last_change_at
      FROM s GROUP BY 1),
v AS (SELECT s.employee_id,
             last(department ORDER BY changed_at, update_id) FILTER (WHERE department IS NOT NULL AND op = 'upsert') AS department,
             last(level ORDER BY changed_at, update_id) FILTER (WHERE level IS NOT NULL AND op = 'upsert') AS level,
             last(salary ORDER BY changed_at, update_id) FILTER (WHERE salary IS NOT NULL AND op = 'upsert') AS salary,
             last(is_active ORDER BY changed_at, update_id) FILTER (WHERE is_active IS NOT NULL AND op = 'upsert') AS is_active,
             last(location ORDER BY changed_at, update_id) FILTER (WHERE location IS NOT NULL AND op = 'upsert') AS location
      FROM s JOIN f ON s.employee_id = f.employee_id AND s.seg = f.seg GROUP BY 1),
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_login DESC NULLS LAST,
         CASE WHEN isnan(salary) THEN NULL ELSE salary END DESC NULLS LAST, name ASC NULLS LAST,
         -- then column by column, the greater value first: NaN below every number, NULL below all
         age DESC NULLS LAST, salary IS NULL, is_active DESC NULLS LAST, join_date DESC NULLS LAST, rating DESC NULLS LAST,
         list_transform(skills, lambda x: {'some': x IS NOT NULL, 'x': coalesce(x, '')}) DESC NULLS LAST,
         list_transform(list_sort(map_entries(metadata)), lambda e: {'k': e.key, 'some': e.value IS NOT NULL, 'x': coalesce(e.value, '')}) DESC NULLS LAST,
         address IS NULL, address.street DESC NULLS LAST, address.city DESC NULLS LAST, address.zip_code DESC NULLS LAST,
         bonus IS NULL, isnan(bonus), bonus DESC, projects_completed DESC NULLS LAST,
         satisfaction_score IS NULL, isnan(satisfaction_score), satisfaction_score DESC) AS rn
  FROM employees WHERE id IS NOT NULL) WHERE rn = 1),
cur AS (
  SELECT coalesce(d.id, f.employee_id) AS id,
         CASE WHEN f.seg > 0 THEN v.department ELSE coalesce(v.department, d.metadata['department']) END AS department,
         CASE WHEN f.seg > 0 THEN v.level ELSE coalesce(v.level, d.metadata['level']) END AS level,
         CASE WHEN f.seg > 0 THEN v.salary ELSE coalesce(v.salary, d.salary) END AS salary,
         CASE WHEN f.seg > 0 THEN v.is_active ELSE coalesce(v.is_active, d.is_active) END AS is_active,
         CASE WHEN f.seg > 0 THEN v.location ELSE coalesce(v.location, d.metadata['location']) END AS location,
         f.last_change_at
  FROM d FULL OUTER JOIN f ON d.id = f.employee_id LEFT JOIN v ON v.employee_id = f.employee_id
  WHERE CASE WHEN f.employee_id IS NOT NULL THEN f.last_op = 'upsert' ELSE true END)
SELECT * FROM cur
)

-- Version history: one version per upsert, fields carried over within a run of upserts, closed by the next change.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH c AS (SELECT * FROM (SELECT * REPLACE (lower(regexp_replace(op, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS op)
  FROM (SELECT DISTINCT * FROM employee_updates)) WHERE op IN ('upsert', 'delete')),
s AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY employee_id ORDER BY changed_at, update_id) AS seg,
             lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, update_id) AS valid_to
      FROM c)
SELECT employee_id, update_id, changed_at AS valid_from, valid_to,
       last_value(department IGNORE NULLS) OVER w AS department,
       last_value(level IGNORE NULLS) OVER w AS level,
       last_value(salary IGNORE NULLS) OVER w AS salary,
       last_value(is_active IGNORE NULLS) OVER w AS is_active,
       last_value(location IGNORE NULLS) OVER w AS location,
       valid_to IS NULL AS is_current
FROM s
WINDOW w AS (PARTITION BY employee_id, seg ORDER BY changed_at, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
QUALIFY op = 'upsert'
)

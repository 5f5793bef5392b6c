-- Each salary-giving upsert with the previous one's salary and the percentage change.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at) FROM (
WITH c AS (SELECT * FROM (SELECT * REPLACE (lower(regexp_replace(op, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS op)
  FROM (SELECT DISTINCT * FROM employee_updates)) WHERE op = 'upsert' AND salary IS NOT NULL)
SELECT employee_id, update_id, changed_at,
       lag(salary) OVER w AS old_salary, salary AS new_salary,
       (salary::DOUBLE - (lag(salary) OVER w)::DOUBLE) / NULLIF((lag(salary) OVER w)::DOUBLE, 0) * 100 AS pct_change
FROM c WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at, update_id)
)

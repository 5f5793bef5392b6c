-- Moves between consecutive department values per employee.
WITH c AS (SELECT * FROM (SELECT * REPLACE (lower(regexp_replace(op, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS op)
  FROM (SELECT DISTINCT * FROM employee_updates)) WHERE op = 'upsert' AND department IS NOT NULL),
p AS (SELECT employee_id, lag(department) OVER (PARTITION BY employee_id ORDER BY changed_at, update_id) AS from_department,
             department AS to_department FROM c)
SELECT from_department, to_department, count(*) AS transfers, count(DISTINCT employee_id) AS employees
FROM p WHERE from_department IS NOT NULL AND from_department <> to_department GROUP BY 1, 2

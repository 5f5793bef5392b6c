-- First and last successful login and count per employee, with the snapshot's latest last_login.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (first_login_at AT TIME ZONE 'UTC' AS first_login_at, last_login_at AT TIME ZONE 'UTC' AS last_login_at, snapshot_last_login AT TIME ZONE 'UTC' AS snapshot_last_login) FROM (
WITH e AS (SELECT employee_id, min(login_at) AS first_login_at, max(login_at) AS last_login_at, count(*) AS successful_logins
           FROM (SELECT DISTINCT * FROM logins WHERE success) GROUP BY 1),
s AS (SELECT id, max(last_login) AS snapshot_last_login FROM employees WHERE id IS NOT NULL GROUP BY 1)
SELECT e.*, s.snapshot_last_login FROM e LEFT JOIN s ON e.employee_id = s.id
)

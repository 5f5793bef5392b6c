-- Sessions of successful logins separated by more than 30 minutes.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (session_start AT TIME ZONE 'UTC' AS session_start, session_end AT TIME ZONE 'UTC' AS session_end) FROM (
WITH e AS (SELECT DISTINCT login_id, employee_id, login_at FROM logins WHERE success),
g AS (SELECT *, lag(login_at) OVER (PARTITION BY employee_id ORDER BY login_at, login_id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR login_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY employee_id ORDER BY login_at, login_id) AS sid FROM g)
SELECT employee_id, min(login_at) AS session_start, max(login_at) AS session_end, count(*) AS logins
FROM s GROUP BY employee_id, sid
)

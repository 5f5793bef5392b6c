-- Failed events completing five or more failures of the employee within ten minutes.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (alert_at AT TIME ZONE 'UTC' AS alert_at) FROM (
WITH f AS (SELECT DISTINCT login_id, employee_id, login_at FROM logins WHERE NOT success),
c AS (SELECT a.login_id, a.employee_id, a.login_at AS alert_at, count(*) AS failures_in_window
      FROM f a JOIN f b ON a.employee_id = b.employee_id
       AND b.login_at BETWEEN a.login_at - INTERVAL 10 MINUTE AND a.login_at
      GROUP BY 1, 2, 3)
SELECT * FROM c WHERE failures_in_window >= 5
)

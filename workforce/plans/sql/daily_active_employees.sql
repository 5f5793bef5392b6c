-- Distinct successful employees and login counts per UTC day of login_at.
WITH e AS (SELECT DISTINCT * FROM logins)
SELECT CAST(login_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT employee_id) FILTER (WHERE success) AS active_employees,
       count(*) FILTER (WHERE success) AS successful_logins, count(*) FILTER (WHERE NOT success) AS failed_logins
FROM e GROUP BY 1

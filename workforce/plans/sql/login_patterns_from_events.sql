-- Attempts, successes, failures and distinct successful employees per UTC hour of login_at.
WITH e AS (SELECT DISTINCT * FROM logins)
SELECT CAST(hour(login_at AT TIME ZONE 'UTC') AS INTEGER) AS login_hour, count(*) AS attempts,
       count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE NOT success) AS failures,
       count(DISTINCT employee_id) FILTER (WHERE success) AS distinct_employees
FROM e GROUP BY 1

-- Rows and mean satisfaction per UTC hour of the last login.
SELECT CAST(hour(last_login AT TIME ZONE 'UTC') AS INTEGER) AS login_hour, count(*) AS login_count,
       avg(satisfaction_score) AS avg_satisfaction_during_hour
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) GROUP BY 1 ORDER BY 1 NULLS FIRST

-- Rows and mean satisfaction per UTC weekday and hour of the last login.
SELECT strftime(last_login AT TIME ZONE 'UTC', '%a') AS login_day_of_week,
       CAST(hour(last_login AT TIME ZONE 'UTC') AS INTEGER) AS login_hour,
       count(*) AS login_count, avg(satisfaction_score) AS avg_satisfaction
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND last_login IS NOT NULL GROUP BY 1, 2

-- Calendar parts of join date and (UTC) last login.
SELECT id,
       CAST(year(join_date) AS INTEGER) AS join_year,
       CAST(month(join_date) AS INTEGER) AS join_month,
       CAST(day(join_date) AS INTEGER) AS join_day,
       CAST(hour(last_login AT TIME ZONE 'UTC') AS INTEGER) AS login_hour,
       strftime(last_login AT TIME ZONE 'UTC', '%a') AS login_day_of_week
FROM employees

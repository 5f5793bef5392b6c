-- Sessions per length band with their logins and mean logins per session.
WITH e AS (SELECT DISTINCT login_id, employee_id, login_at FROM logins WHERE success),
g AS (SELECT *, lag(login_at) OVER (PARTITION BY employee_id ORDER BY login_at, login_id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR login_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY employee_id ORDER BY login_at, login_id) AS sid FROM g),
x AS (SELECT count(*) AS logins, (epoch_us(max(login_at)) - epoch_us(min(login_at))) / 60000000.0 AS minutes
      FROM s GROUP BY employee_id, sid)
SELECT CASE WHEN logins = 1 THEN 'single login' WHEN minutes < 5 THEN 'under 5 min' WHEN minutes < 30 THEN '5-30 min'
            WHEN minutes < 120 THEN '30 min-2 h' ELSE '2 h and more' END AS length_band,
       count(*) AS sessions, CAST(sum(logins) AS BIGINT) AS logins, avg(logins) AS avg_logins_per_session
FROM x GROUP BY 1

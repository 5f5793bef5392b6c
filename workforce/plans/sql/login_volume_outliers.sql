-- Employees whose successful login count exceeds mean + 3 population standard deviations.
WITH c AS (SELECT employee_id, count(*) AS logins FROM (SELECT DISTINCT * FROM logins) WHERE success GROUP BY 1),
s AS (SELECT avg(logins) AS m, stddev_pop(logins) AS sd FROM c)
SELECT employee_id, logins, (logins - m) / NULLIF(sd, 0) AS z_score FROM c, s WHERE logins > m + 3 * sd

-- Rows, repeated deliveries, late events and worst lateness per UTC arrival day.
WITH r AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, login_id,
                  epoch_us(received_at) - epoch_us(login_at) AS lateness FROM logins)
SELECT day, count(*) AS rows, count(*) - count(DISTINCT login_id) AS repeated_rows,
       count(DISTINCT login_id) FILTER (WHERE lateness > 3600000000) AS late_events,
       CAST(floor(max(lateness) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM r GROUP BY day

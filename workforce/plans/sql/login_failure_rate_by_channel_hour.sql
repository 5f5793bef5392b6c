-- Attempts, failures and failure share per normalised channel and UTC hour.
WITH e AS (SELECT DISTINCT * FROM logins)
SELECT coalesce(lower(regexp_replace(channel, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'unknown') AS channel,
       CAST(hour(login_at AT TIME ZONE 'UTC') AS INTEGER) AS login_hour,
       count(*) AS attempts, count(*) FILTER (WHERE NOT success) AS failures,
       (count(*) FILTER (WHERE NOT success)) / count(*)::DOUBLE AS failure_rate
FROM e GROUP BY 1, 2

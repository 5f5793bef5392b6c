-- Attempts, successes, success rate and distinct employees per normalised channel.
WITH e AS (SELECT DISTINCT * FROM logins)
SELECT coalesce(lower(regexp_replace(channel, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'unknown') AS channel,
       count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       (count(*) FILTER (WHERE success)) / count(*)::DOUBLE AS success_rate,
       count(DISTINCT employee_id) AS distinct_employees
FROM e GROUP BY 1

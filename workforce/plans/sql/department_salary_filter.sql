-- Engineering rows (as stored in the map) earning more than 50,000.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
SELECT * FROM employees WHERE metadata['department'] = 'Engineering' AND salary > 50000 AND NOT isnan(salary)
)

-- Employee rows whose critical columns are present (salary not NaN).
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (last_login AT TIME ZONE 'UTC' AS last_login) FROM (
SELECT * FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
)

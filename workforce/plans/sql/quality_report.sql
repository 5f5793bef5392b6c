-- Row counts before and after dropping incomplete rows.
SELECT count(*) AS original_count,
       count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)) AS cleaned_count,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)) AS removed_count
FROM employees

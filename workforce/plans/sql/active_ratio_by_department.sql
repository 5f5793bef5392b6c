-- Active, inactive and unknown counts per department and the active share.
SELECT metadata['department'] AS department, count(*) AS employee_count,
       count(*) FILTER (WHERE is_active) AS active, count(*) FILTER (WHERE NOT is_active) AS inactive,
       count(*) FILTER (WHERE is_active IS NULL) AS unknown,
       (count(*) FILTER (WHERE is_active)) / NULLIF(count(*) FILTER (WHERE is_active IS NOT NULL), 0)::DOUBLE AS active_ratio
FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) GROUP BY 1

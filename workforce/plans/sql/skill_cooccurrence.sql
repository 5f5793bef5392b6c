-- Rows listing each pair of distinct skills together.
WITH s AS (SELECT row_number() OVER () AS r, unnest(list_distinct(list_filter(skills, lambda x: x IS NOT NULL))) AS skill FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count
FROM s a JOIN s b ON a.r = b.r AND a.skill < b.skill GROUP BY 1, 2

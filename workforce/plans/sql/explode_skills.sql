-- One row per skill element with its 0-based position.
SELECT id, CAST(i - 1 AS INTEGER) AS pos, skills[i] AS skill
FROM employees, range(1, len(skills) + 1) AS r(i)
WHERE skills IS NOT NULL

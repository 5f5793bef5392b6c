-- Row count and NULL fraction of each critical column over the whole snapshot.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) / NULLIF(count(*), 0)::DOUBLE AS id_null_fraction,
       count(*) FILTER (WHERE name IS NULL) / NULLIF(count(*), 0)::DOUBLE AS name_null_fraction,
       count(*) FILTER (WHERE age IS NULL) / NULLIF(count(*), 0)::DOUBLE AS age_null_fraction,
       count(*) FILTER (WHERE salary IS NULL) / NULLIF(count(*), 0)::DOUBLE AS salary_null_fraction
FROM employees

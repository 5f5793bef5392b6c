-- Head count and mean salary per tenure band at 2025-01-01.
WITH c AS (SELECT salary, join_date,
                  year(DATE '2025-01-01') - year(join_date)
                  - CASE WHEN month(join_date) > 1 OR day(join_date) > 1 THEN 1 ELSE 0 END AS years
           FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT CASE WHEN join_date IS NULL OR join_date > DATE '2025-01-01' THEN 'unknown'
            WHEN years < 1 THEN '<1' WHEN years <= 2 THEN '1-2' WHEN years <= 5 THEN '3-5'
            WHEN years <= 9 THEN '6-9' ELSE '10+' END AS tenure_band,
       count(*) AS employee_count, avg(salary) AS avg_salary
FROM c GROUP BY 1

-- Head count and mean salary by department, age group and salary category with subtotals.
WITH c AS (
  SELECT metadata['department'] AS department, salary,
         CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult' WHEN age < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
         CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_category
  FROM employees WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary))
SELECT department, age_group, salary_category,
       CAST(grouping(department) + grouping(age_group) + grouping(salary_category) AS INTEGER) AS grouping_level,
       count(*) AS employee_count, avg(salary) AS avg_salary
FROM c GROUP BY ROLLUP (department, age_group, salary_category)

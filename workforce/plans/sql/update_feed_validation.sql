-- Changes breaking a feed rule, with the sorted rule names and delivery count.
WITH g AS (SELECT update_id, count(*) AS deliveries, any_value(employee_id) AS employee_id,
                  lower(regexp_replace(any_value(op), '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS op,
                  any_value(salary) AS salary,
                  any_value(department IS NOT NULL OR level IS NOT NULL OR salary IS NOT NULL
                            OR is_active IS NOT NULL OR location IS NOT NULL) AS any_field
           FROM employee_updates GROUP BY update_id),
r AS (SELECT *, list_sort(list_filter([
         CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'op_invalid' END,
         CASE WHEN salary IS NOT NULL AND salary <= 0 THEN 'salary_not_positive' END,
         CASE WHEN op = 'upsert' AND NOT any_field THEN 'empty_upsert' END,
         CASE WHEN op = 'delete' AND any_field THEN 'delete_with_fields' END,
         CASE WHEN deliveries > 1 THEN 'repeated_delivery' END], lambda x: x IS NOT NULL)) AS reasons FROM g)
SELECT update_id, employee_id, reasons, deliveries FROM r WHERE len(reasons) > 0

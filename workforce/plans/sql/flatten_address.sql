-- Address struct fields as plain columns.
SELECT id, name, address.street AS street, address.city AS city, address.zip_code AS zip_code FROM employees

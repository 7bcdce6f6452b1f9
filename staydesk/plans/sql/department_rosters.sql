-- One '<department>: <employee>' line per employee.
SELECT id AS employee_id, department_id, CAST(department_id AS VARCHAR) || ': ' || full_name AS line FROM employees

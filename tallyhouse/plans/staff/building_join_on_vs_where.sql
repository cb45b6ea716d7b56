SELECT 'on' AS filter_place, emp_id, salary, dept_name, location
FROM employees LEFT JOIN departments ON departments.dept_id = employees.dept_id AND location = 'Building A'
UNION ALL
SELECT 'where', emp_id, salary, dept_name, location
FROM employees LEFT JOIN departments USING (dept_id) WHERE location = 'Building A'

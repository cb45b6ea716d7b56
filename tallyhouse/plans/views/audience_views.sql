SELECT 'hr' AS view_name, emp_id, last_name, salary, dept_id, email
FROM employees JOIN departments USING (dept_id) WHERE dept_name = 'HR'
UNION ALL SELECT 'finance', emp_id, last_name, salary, NULL, NULL FROM employees
UNION ALL SELECT 'top_performers', emp_id, last_name, salary, dept_id, NULL
FROM employees JOIN departments USING (dept_id) WHERE salary > 55000

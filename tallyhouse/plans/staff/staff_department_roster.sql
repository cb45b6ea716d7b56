SELECT emp_id, dept_id, last_name, dept_name, location, 'Matched' AS record_status
FROM employees JOIN departments USING (dept_id)
UNION ALL
SELECT emp_id, dept_id, last_name, NULL, NULL, 'Employee without department'
FROM employees ANTI JOIN departments USING (dept_id)
UNION ALL
SELECT NULL, dept_id, NULL, dept_name, location, 'Department without employees'
FROM departments ANTI JOIN employees USING (dept_id)

SELECT emp_id, first_name || ' ' || last_name AS emp_name, dept_id, manager_id, dept_name
FROM employees NATURAL JOIN departments

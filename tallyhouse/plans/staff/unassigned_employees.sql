SELECT emp_id, first_name, last_name FROM employees ANTI JOIN assignments ON employee_id = emp_id

SELECT emp_id, last_name, department,
       EXISTS (
           FROM assignments JOIN projects USING (project_id) WHERE employee_id = emp_id AND projects.status = 'Active'
       ) AS on_active_project
FROM employees SEMI JOIN assignments ON employee_id = emp_id

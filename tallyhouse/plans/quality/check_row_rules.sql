SELECT 'employees' AS table_name, emp_id AS row_id, 'name_required' AS rule_name
FROM employees WHERE first_name IS NULL OR last_name IS NULL
UNION ALL SELECT 'employees', emp_id, 'hire_date_required' FROM employees WHERE hire_date IS NULL
UNION ALL SELECT 'employees', emp_id, 'salary_positive' FROM employees WHERE salary <= 0
UNION ALL SELECT 'projects', project_id, 'name_required' FROM projects WHERE project_name IS NULL
UNION ALL SELECT 'projects', project_id, 'ends_after_start' FROM projects WHERE end_date <= start_date
UNION ALL SELECT 'projects', project_id, 'status_known' FROM projects
WHERE status NOT IN ('Active', 'Completed', 'On hold')
UNION ALL SELECT 'assignments', assignment_id, 'hours_in_range' FROM assignments
WHERE hours_worked < 0 OR hours_worked > 500

WITH closed AS (SELECT dept_id FROM departments WHERE location = 'Building D'),
     leavers AS (SELECT emp_id FROM employees SEMI JOIN closed USING (dept_id)),
     cancelled AS (SELECT project_id FROM projects SEMI JOIN closed USING (dept_id))
SELECT 'departments' AS table_name, dept_id AS row_id FROM closed
UNION ALL SELECT 'employees', emp_id FROM leavers
UNION ALL SELECT 'projects', project_id FROM cancelled
UNION ALL SELECT 'assignments', assignment_id FROM assignments
WHERE employee_id IN (FROM leavers) OR project_id IN (FROM cancelled)

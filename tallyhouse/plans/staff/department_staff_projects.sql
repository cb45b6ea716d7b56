SELECT dept_id, emp_id, project_id, dept_name, last_name, salary, project_name, projects.budget,
       row_number() OVER (
           ORDER BY dept_name NULLS LAST, last_name NULLS LAST, dept_id, emp_id NULLS LAST, project_id NULLS LAST
       ) AS sort_no
FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)

SELECT project_id, dept_id, project_name, dept_name,
       if(project_id IS NULL, 'Department without projects', 'Project without department') AS gap
FROM projects FULL JOIN departments USING (dept_id)
WHERE project_id IS NULL OR departments.dept_id IS NULL

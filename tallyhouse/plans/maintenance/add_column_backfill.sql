SELECT project_id, project_name, projects.budget, TIMESTAMP '2024-05-31 18:00:00' AS created_date, manager_id
FROM projects LEFT JOIN departments USING (dept_id)

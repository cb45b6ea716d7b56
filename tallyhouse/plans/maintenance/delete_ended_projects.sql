SELECT project_id, project_name, dept_id, budget, start_date, end_date, status
FROM projects
WHERE end_date < DATE '2023-01-04'

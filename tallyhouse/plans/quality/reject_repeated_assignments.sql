SELECT assignment_id, employee_id, project_id, assignment_date,
       min(assignment_id) OVER (PARTITION BY employee_id, project_id, assignment_date) AS kept_id
FROM assignments
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL AND assignment_date IS NOT NULL
QUALIFY assignment_id > kept_id

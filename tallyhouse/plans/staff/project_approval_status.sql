SELECT project_id, project_name, projects.budget, dept_name,
       CASE WHEN coalesce(projects.budget, 0) <= 100000 THEN 'Standard Process'
            WHEN projects.budget <= 150000 THEN 'Management Approval Needed'
            ELSE 'Critical Review Required' END AS approval_status
FROM projects JOIN departments USING (dept_id)

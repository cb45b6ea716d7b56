SELECT project_id,
       project_id NOT IN (SELECT project_id FROM assignments) AS not_in_all,
       project_id NOT IN (SELECT project_id FROM assignments WHERE project_id IS NOT NULL) AS not_in_known
FROM projects

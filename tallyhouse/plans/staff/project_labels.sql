SELECT project_id,
       if(budget > 15000000, 'large', if(budget >= 100000 AND budget <= 1500000, 'Medium', 'small')) AS budget_category,
       concat('project: ', project_name, ' - Budget: $', budget, ' - Status: ', status) AS project_info
FROM projects

WITH raised AS (
    SELECT emp_id, round(salary * 1.10, 2)::DECIMAL(12, 2) AS salary, hire_date, status FROM employees
), promoted AS (
    SELECT * REPLACE (if(salary > 60000 AND hire_date < DATE '2024-02-02', 'Senior', status) AS status) FROM raised
)
SELECT emp_id,
       CASE WHEN status = 'Inactive' THEN 'Unassigned'
            WHEN salary < 50000 THEN 'Junior'
            WHEN salary <= 80000 THEN 'Senior'
            ELSE 'Management' END AS department,
       salary, hire_date, status
FROM promoted
WHERE salary IS NOT NULL
  AND status IS DISTINCT FROM 'Terminated'
  AND (status = 'Inactive' AND salary < 40000 AND hire_date > DATE '2024-06-04') IS NOT TRUE
  AND (hire_date < DATE '2020-01-01') IS NOT TRUE

WITH members AS (
    SELECT dept_id, emp_id, salary FROM employees
    UNION ALL BY NAME
    SELECT dept_id, project_id, budget AS funding FROM projects
)
SELECT dept_name, location, count(emp_id) AS employee_count,
       round(((sum(salary) * 1000)::HUGEINT // count(salary))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_salary,
       count(project_id) AS project_count, coalesce(sum(funding), 0) AS total_budget,
       round(((total_budget * 1000)::HUGEINT // nullif(employee_count, 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DECIMAL(38, 2) AS budget_per_employee
FROM departments LEFT JOIN members USING (dept_id)
GROUP BY dept_name, location

SELECT dept_name, count(emp_id) AS employee_count, coalesce(sum(salary)::DOUBLE / count(salary), 0) AS avg_salary,
       coalesce(max(salary), 0)::DECIMAL(10, 2) AS max_salary, coalesce(min(salary), 0)::DECIMAL(10, 2) AS min_salary
FROM departments LEFT JOIN employees USING (dept_id)
GROUP BY ALL

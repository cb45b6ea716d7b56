SELECT department, count(*) AS total_employees,
       round(((sum(salary) * 1000)::HUGEINT // count(salary))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_salary,
       coalesce(max(salary) FILTER (salary > 0), 0)::DECIMAL(10, 2) AS highest_salary,
       coalesce(min(salary) FILTER (salary < 100000), 100000)::DECIMAL(10, 2) AS lowest_salary_capped,
       max(name) AS greatest_name,
       first(name ORDER BY salary DESC, emp_id) FILTER (salary IS NOT NULL) AS top_earner
FROM (SELECT *, first_name || ' ' || last_name AS name FROM employees)
GROUP BY department
HAVING total_employees > 1

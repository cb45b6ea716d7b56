SELECT dept_id, dept_name,
       round(((sum(salary) * 1000)::HUGEINT // count(salary))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_salary
FROM departments JOIN employees USING (dept_id)
GROUP BY ALL
HAVING sum(salary - 50000) > 0

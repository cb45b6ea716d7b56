SELECT dept_id, dept_name, count(emp_id) AS employee_count
FROM employees RIGHT JOIN departments USING (dept_id)
GROUP BY ALL

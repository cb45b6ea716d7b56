WITH sales AS (SELECT salary FROM employees WHERE department = 'Sales')
SELECT emp_id, salary, (SELECT min(salary) FROM sales) AS lowest_sales_salary
FROM employees
WHERE salary > ANY (FROM sales)

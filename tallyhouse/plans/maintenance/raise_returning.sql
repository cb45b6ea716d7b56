SELECT emp_id, salary AS old_salary, (salary + 5000)::DECIMAL(12, 2) AS new_salary
FROM employees
WHERE department = 'IT'

SELECT emp_id, (SELECT coalesce(max(log_id), 0) FROM audit_log) + row_number() OVER (ORDER BY emp_id) AS log_id,
       salary::DECIMAL(12, 2) AS old_salary, round(salary * 1.15, 2)::DECIMAL(12, 2) AS new_salary, status AS old_status
FROM employees
WHERE department = 'Sales'

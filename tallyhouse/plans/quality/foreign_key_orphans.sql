FROM (
    SELECT 'bank_accounts.customer_id' AS reference_name, account_id AS row_id, customer_id AS missing_id
    FROM bank_accounts ANTI JOIN bank_customers USING (customer_id)
    UNION ALL SELECT 'bank_transactions.from_account_id', transaction_id, from_account_id
    FROM bank_transactions ANTI JOIN bank_accounts ON from_account_id = account_id
    UNION ALL SELECT 'bank_transactions.to_account_id', transaction_id, to_account_id
    FROM bank_transactions ANTI JOIN bank_accounts ON to_account_id = account_id
    UNION ALL SELECT 'employees.dept_id', emp_id, dept_id FROM employees ANTI JOIN departments USING (dept_id)
    UNION ALL SELECT 'projects.dept_id', project_id, dept_id FROM projects ANTI JOIN departments USING (dept_id)
    UNION ALL SELECT 'employees.manager_id', e.emp_id, e.manager_id
    FROM employees e ANTI JOIN employees boss ON boss.emp_id = e.manager_id
    UNION ALL SELECT 'assignments.employee_id', assignment_id, employee_id
    FROM assignments ANTI JOIN employees ON employee_id = emp_id
    UNION ALL SELECT 'assignments.project_id', assignment_id, project_id
    FROM assignments ANTI JOIN projects USING (project_id)
)
WHERE missing_id IS NOT NULL

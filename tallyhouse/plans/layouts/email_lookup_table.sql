SELECT emp_id, customer_id, lower(bank_customers.email) AS email_key, full_name
FROM employees JOIN bank_customers ON lower(bank_customers.email) = lower(employees.email)

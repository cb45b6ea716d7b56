SELECT emp_id, first_name || ' ' || last_name AS full_name, upper(full_name) AS full_name_upper,
       length(last_name)::INTEGER AS last_name_length, left(email, 3) AS email_prefix,
       ifnull(email, 'No email provided') AS contact,
       round(((salary * 1000)::BIGINT // 12)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(10, 2) AS monthly_salary,
       (salary * 0.10)::DECIMAL(12, 4) AS raise_amount, year(hire_date)::INTEGER AS hire_year,
       date_sub('year', hire_date, DATE '2024-05-31')::INTEGER AS years_of_service
FROM employees

SELECT emp_id, EXISTS (FROM departments WHERE dept_name = department AND budget > 100000) AS well_funded,
       salary AS old_salary,
       round(salary * if(
           EXISTS (FROM departments WHERE dept_name = department AND budget > 100000), 1.10, 1.05
       ), 2)::DECIMAL(12, 2) AS new_salary
FROM employees

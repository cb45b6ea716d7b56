WITH named AS (SELECT emp_id, first_name || ' ' || last_name AS name, manager_id FROM employees)
SELECT own.emp_id, own.name AS employee_name, own.manager_id, boss.name AS manager_name
FROM named own LEFT JOIN named boss ON boss.emp_id = own.manager_id

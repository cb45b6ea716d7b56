WITH RECURSIVE below AS (
    SELECT own.emp_id, own.emp_id AS top_emp_id, 0 AS depth
    FROM employees own ANTI JOIN employees boss ON boss.emp_id = own.manager_id
    UNION ALL
    SELECT employees.emp_id, top_emp_id, depth + 1 FROM employees JOIN below ON below.emp_id = manager_id
)
SELECT emp_id, top_emp_id, depth, depth IS NULL AS in_loop
FROM employees LEFT JOIN below USING (emp_id)

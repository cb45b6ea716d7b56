WITH tested AS (
    SELECT emp_id, last_name, salary,
           hire_date > DATE '2020-01-01' AS recent_hire,
           salary >= 60000 AND salary <= 70000 AS mid_pay,
           left(last_name, 1) IN ('S', 'J') AS name_s_or_j,
           contains(email, 'inbox') AS email_inbox,
           department = 'IT' AND manager_id IS NOT NULL AS managed_it,
           salary > 65000 OR hire_date > DATE '2020-01-01' AS high_pay_or_recent,
           department NOT IN ('IT', 'HR', 'Sales') AS other_departments
    FROM employees
)
SELECT list_name, emp_id, last_name, salary
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (emp_id, last_name, salary)) INTO NAME list_name VALUE listed)
WHERE listed

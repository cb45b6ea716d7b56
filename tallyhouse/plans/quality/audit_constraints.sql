WITH counted AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(last_name) AS last_name_not_null,
           count(*) FILTER (salary <= 0) AS salary_positive,
           count(dept_id) FILTER (dept_id NOT IN (SELECT dept_id FROM departments)) AS dept_exists,
           count(emp_id) - count(DISTINCT emp_id) AS emp_id_unique,
           count(email) - count(DISTINCT email) AS email_unique,
           count(phone) - count(DISTINCT phone) AS phone_unique,
           count(first_name || last_name)
               - count(DISTINCT (first_name, last_name)) FILTER (first_name || last_name IS NOT NULL) AS name_unique
    FROM employees
)
SELECT rule_name, rows_checked, violations, violations = 0 AS can_add
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE violations)

WITH high AS (SELECT first_name, last_name FROM employees WHERE salary > 65000),
     recent AS (SELECT first_name, last_name FROM employees WHERE hire_date > DATE '2020-01-01')
SELECT 'high_or_recent' AS list_name, * FROM (FROM high UNION FROM recent)
UNION ALL SELECT 'high_and_recent', * FROM (FROM high INTERSECT FROM recent)
UNION ALL SELECT 'high_not_recent', * FROM (FROM high EXCEPT FROM recent)

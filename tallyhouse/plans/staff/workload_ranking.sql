WITH booked AS (
    SELECT employee_id AS emp_id, (sum(hours_worked) * 100)::HUGEINT // count(hours_worked) AS hundredths
    FROM assignments GROUP BY ALL
)
SELECT emp_id, first_name || ' ' || last_name AS employee_name, department,
       round(hundredths::DECIMAL(30, 0) * 0.01, 1)::DECIMAL(6, 1) AS avg_hours,
       rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS salary_rank
FROM employees LEFT JOIN booked USING (emp_id)

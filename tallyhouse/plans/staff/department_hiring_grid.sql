WITH hires AS (
    SELECT dept_id, year(hire_date)::INTEGER AS hire_year, count(*) AS hires
    FROM employees WHERE hire_date IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT dept_id, dept_name, unnest((SELECT list(DISTINCT hire_year) FROM hires)) AS hire_year FROM departments
)
SELECT dept_id, hire_year, dept_name, coalesce(hires.hires, 0) AS hires
FROM grid LEFT JOIN hires USING (dept_id, hire_year)

WITH pay AS (
    SELECT department AS dept_name, (sum(salary) * 1200)::HUGEINT // (100 * count(salary)) AS tenths
    FROM employees WHERE salary IS NOT NULL GROUP BY ALL
)
SELECT dept_id, budget AS old_budget, round(tenths::DECIMAL(30, 0) * 0.1)::INTEGER AS new_budget
FROM departments LEFT JOIN pay USING (dept_name)

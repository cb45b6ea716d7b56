WITH running AS (
    SELECT a.account_id, t.created_at::DATE AS transfer_date, c.customer_id, c.daily_limit_kzt,
           t.transaction_id, t.amount_kzt,
           sum(t.amount_kzt) OVER (PARTITION BY a.account_id, t.created_at::DATE ORDER BY t.transaction_id) AS so_far
    FROM bank_transactions t
    JOIN bank_accounts a ON a.account_id = t.from_account_id
    JOIN bank_customers c USING (customer_id)
    WHERE t.type = 'transfer' AND t.status = 'completed' AND t.created_at IS NOT NULL
)
SELECT account_id, transfer_date, customer_id, daily_limit_kzt, count(*) AS transfer_count,
       sum(amount_kzt) AS outflow_kzt, min(transaction_id) FILTER (so_far > daily_limit_kzt) AS first_over_id
FROM running
GROUP BY account_id, transfer_date, customer_id, daily_limit_kzt
HAVING sum(amount_kzt) > daily_limit_kzt

WITH sent AS (
    SELECT from_account_id AS account_id, transaction_id, created_at, amount_kzt,
           max(created_at) OVER (
               PARTITION BY from_account_id ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS latest_before,
           count(created_at) OVER (PARTITION BY from_account_id, date_trunc('hour', created_at)) AS in_hour
    FROM bank_transactions WHERE status = 'completed'
), findings AS (
    SELECT 'Large transaction (> 5,000,000 KZT)' AS reason, account_id, transaction_id, created_at, amount_kzt
    FROM sent WHERE amount_kzt > 5000000
    UNION ALL
    SELECT 'High frequency (>10 transactions/hour)', account_id, NULL, date_trunc('hour', min(created_at)), NULL
    FROM sent WHERE in_hour > 10 GROUP BY account_id
    UNION ALL
    SELECT 'Rapid sequential transfer (<60 seconds between)', account_id, transaction_id, created_at, amount_kzt
    FROM sent WHERE created_at < latest_before + INTERVAL 60 SECOND
)
SELECT f.reason, a.account_number, f.transaction_id, f.created_at, f.amount_kzt, c.full_name, c.tin
FROM findings f JOIN bank_accounts a USING (account_id) JOIN bank_customers c USING (customer_id)

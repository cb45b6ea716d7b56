SELECT from_account_id AS account_id, date_trunc('hour', created_at) AS hour_start,
       count(*) AS transaction_count, sum(amount_kzt) AS volume_kzt
FROM bank_transactions
WHERE status = 'completed' AND from_account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING transaction_count > 10

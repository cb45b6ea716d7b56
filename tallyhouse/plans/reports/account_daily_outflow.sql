SELECT from_account_id AS account_id, CAST(created_at AS DATE) AS outflow_date,
       count(*) AS sent_count, sum(amount_kzt) AS sent_kzt,
       coalesce(sum(amount_kzt) FILTER (type = 'transfer'), 0) AS transfer_kzt
FROM bank_transactions
WHERE status = 'completed' AND from_account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL

SELECT created_at::DATE AS transaction_date, type, count(*) AS transaction_count, sum(amount_kzt) AS volume_kzt,
       sum(amount_kzt)::DOUBLE / count(*) AS average_kzt
FROM bank_transactions
WHERE status = 'completed'
GROUP BY ALL

SELECT account_id, account_number, count(transaction_id) AS sent_count, coalesce(sum(amount_kzt), 0) AS sent_kzt,
       max(created_at) AS last_sent_at
FROM bank_accounts LEFT JOIN bank_transactions ON from_account_id = account_id AND status = 'completed'
GROUP BY ALL

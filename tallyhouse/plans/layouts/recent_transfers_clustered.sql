SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at,
       row_number() OVER (ORDER BY created_at DESC, transaction_id DESC) AS sort_no
FROM bank_transactions
WHERE type = 'transfer' AND status = 'completed' AND created_at >= TIMESTAMP '2024-05-24'

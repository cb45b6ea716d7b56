SELECT from_account_id, to_account_id FROM bank_transactions
WHERE status = 'completed' AND date_trunc('month', created_at) = DATE '2024-05-01'
EXCEPT
SELECT from_account_id, to_account_id FROM bank_transactions
WHERE status = 'completed' AND date_trunc('month', created_at) = DATE '2024-04-01'

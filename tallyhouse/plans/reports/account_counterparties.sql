SELECT from_account_id AS account_id, to_account_id AS counterparty_id FROM bank_transactions WHERE status = 'completed'
UNION
SELECT to_account_id, from_account_id FROM bank_transactions WHERE status = 'completed'

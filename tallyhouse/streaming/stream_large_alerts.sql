SELECT transaction_id, t.created_at, amount_kzt, account_number, full_name, tin
FROM bank_transactions t JOIN bank_accounts ON account_id = from_account_id JOIN bank_customers USING (customer_id)
WHERE amount_kzt > 5000000 AND t.status = 'completed'

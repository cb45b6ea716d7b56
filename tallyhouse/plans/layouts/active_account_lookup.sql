SELECT DISTINCT request_id, account_id, customer_id
FROM payment_requests LEFT JOIN bank_accounts ON account_number = to_account_number AND is_active
WHERE kind = 'transfer'

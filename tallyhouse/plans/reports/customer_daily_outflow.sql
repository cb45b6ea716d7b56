SELECT c.customer_id, count(t.transaction_id) AS transfer_count, coalesce(sum(t.amount_kzt), 0) AS outflow_kzt
FROM bank_customers c
LEFT JOIN bank_accounts a USING (customer_id)
LEFT JOIN (
    FROM bank_transactions WHERE (type, status) = ('transfer', 'completed') AND created_at::DATE = DATE '2024-05-31'
) t ON t.from_account_id = a.account_id
GROUP BY ALL

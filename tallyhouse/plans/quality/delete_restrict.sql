WITH mentions AS (
    SELECT transaction_id, from_account_id AS account_id FROM bank_transactions
    UNION
    SELECT transaction_id, to_account_id FROM bank_transactions
)
SELECT account_id, count(transaction_id) AS referring_rows, min(transaction_id) AS first_blocker_id,
       count(transaction_id) = 0 AS deleted
FROM bank_accounts LEFT JOIN mentions USING (account_id)
WHERE NOT is_active
GROUP BY account_id

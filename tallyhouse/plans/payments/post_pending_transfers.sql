WITH quoted AS (
    SELECT from_currency, to_currency, arg_max(rate, valid_from)::DECIMAL(19, 6) AS rate
    FROM exchange_rates
    WHERE valid_from <= '2024-05-31 18:00:00' AND coalesce(valid_to, 'infinity') > '2024-05-31 18:00:00'
    GROUP BY ALL
), pending AS (
    SELECT t.from_account_id, t.to_account_id, t.amount::DECIMAL(20, 2) AS amount,
           if(s.currency = r.currency, 1, coalesce(direct.rate, round(inward.rate * onward.rate, 6)))
               ::DECIMAL(14, 6) AS rate
    FROM bank_transactions t
    JOIN bank_accounts s ON s.account_id = t.from_account_id AND s.currency = t.currency
    JOIN bank_accounts r ON r.account_id = t.to_account_id
    LEFT JOIN quoted direct ON direct.from_currency = s.currency AND direct.to_currency = r.currency
    LEFT JOIN quoted inward ON inward.from_currency = s.currency AND inward.to_currency = 'KZT'
    LEFT JOIN quoted onward ON onward.from_currency = 'KZT' AND onward.to_currency = r.currency
    WHERE t.type = 'transfer' AND t.status = 'pending'
), legs AS (
    SELECT from_account_id AS account_id, amount AS debit, 0 AS credit FROM pending WHERE rate IS NOT NULL
    UNION ALL
    SELECT to_account_id, 0, round(amount * rate, 2) FROM pending WHERE rate IS NOT NULL
)
SELECT account_id, sum(debit) AS debited, sum(credit) AS credited, balance - sum(debit) + sum(credit) AS new_balance
FROM legs JOIN bank_accounts USING (account_id)
GROUP BY account_id, balance

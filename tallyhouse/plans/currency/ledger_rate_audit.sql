WITH rated AS (
    SELECT t.transaction_id, t.amount_kzt, q.rate AS valid_rate,
           round(t.amount::DECIMAL(20, 2) * q.rate, 2)::DECIMAL(20, 2) AS expected_kzt
    FROM bank_transactions t
    LEFT JOIN exchange_rates q
      ON q.from_currency = t.currency AND q.to_currency = 'KZT'
     AND q.valid_from <= t.created_at AND coalesce(q.valid_to, 'infinity') > t.created_at
    WHERE t.currency <> 'KZT'
    QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY q.valid_from DESC) = 1
)
SELECT transaction_id, if(valid_rate IS NULL, 'no_rate', 'mismatch') AS finding, valid_rate, expected_kzt,
       (amount_kzt - expected_kzt)::DECIMAL(20, 2) AS difference_kzt
FROM rated
WHERE amount_kzt IS DISTINCT FROM expected_kzt

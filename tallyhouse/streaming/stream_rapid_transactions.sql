SELECT transaction_id, from_account_id AS account_id, created_at,
       max(created_at) OVER (
           PARTITION BY from_account_id ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS latest_earlier_at,
       epoch_us(created_at) - epoch_us(latest_earlier_at) AS gap_micros
FROM bank_transactions
WHERE status = 'completed' AND from_account_id IS NOT NULL
QUALIFY gap_micros < 60000000

WITH requests AS (
    SELECT DISTINCT * FROM payment_requests WHERE kind = 'transfer'
), parties AS (
    SELECT a.*, c.status, c.daily_limit_kzt FROM bank_accounts a JOIN bank_customers c USING (customer_id)
), booked AS (
    SELECT from_account_id, created_at::DATE AS day, sum(amount_kzt) AS kzt
    FROM bank_transactions WHERE type = 'transfer' AND status = 'completed' GROUP BY ALL
), quoted AS (
    SELECT r.request_id, q.from_currency, q.to_currency, arg_max(q.rate, q.valid_from) AS rate
    FROM requests r
    JOIN exchange_rates q ON q.valid_from <= r.requested_at AND coalesce(q.valid_to, 'infinity') > r.requested_at
    GROUP BY ALL
)
SELECT r.request_id,
       CASE WHEN r.amount IS NULL OR r.amount <= 0 THEN 'BADAM'
            WHEN s.account_id IS NULL OR t.account_id IS NULL THEN 'ACCNF'
            WHEN NOT s.is_active OR NOT t.is_active THEN 'ACCIN'
            WHEN s.status <> 'active' OR t.status <> 'active' THEN 'CUSBL'
            WHEN r.currency <> s.currency THEN 'CURMM'
            WHEN s.balance < r.amount THEN 'INSUB'
            WHEN if(r.currency = 'KZT', 1, inward.rate) IS NULL THEN 'EXCNF'
            WHEN round(r.amount::DECIMAL(20, 2) * if(r.currency = 'KZT', 1, inward.rate), 2) + coalesce(b.kzt, 0)
                 > s.daily_limit_kzt THEN 'LIMEX'
            WHEN s.currency = t.currency OR direct.rate IS NOT NULL THEN '00000'
            WHEN s.currency IS NOT NULL AND inward.rate IS NOT NULL AND onward.rate IS NOT NULL THEN '00000'
            ELSE 'EXCNF' END AS code
FROM requests r
LEFT JOIN parties s ON s.account_number = r.from_account_number
LEFT JOIN parties t ON t.account_number = r.to_account_number
LEFT JOIN booked b ON b.from_account_id = s.account_id AND b.day = r.requested_at::DATE
LEFT JOIN quoted direct
  ON direct.request_id = r.request_id AND direct.from_currency = s.currency AND direct.to_currency = t.currency
LEFT JOIN quoted inward
  ON inward.request_id = r.request_id AND inward.from_currency = r.currency AND inward.to_currency = 'KZT'
LEFT JOIN quoted onward
  ON onward.request_id = r.request_id AND onward.from_currency = 'KZT' AND onward.to_currency = t.currency

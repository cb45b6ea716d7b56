SELECT r.request_id, q.rate_id, coalesce(q.rate, 1)::DECIMAL(10, 6) AS rate
FROM (SELECT DISTINCT * FROM payment_requests WHERE kind = 'transfer') r
LEFT JOIN exchange_rates q
  ON q.from_currency = r.currency AND q.to_currency = 'KZT'
 AND q.valid_from <= r.requested_at AND coalesce(q.valid_to, 'infinity') > r.requested_at
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY q.valid_from DESC) = 1

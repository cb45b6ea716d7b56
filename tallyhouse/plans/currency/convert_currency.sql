WITH received AS (
    SELECT t.transaction_id, t.amount, t.currency, t.created_at, a.currency AS to_currency
    FROM bank_transactions t JOIN bank_accounts a ON a.account_id = t.to_account_id
), quoted AS (
    SELECT m.created_at, q.from_currency, q.to_currency, arg_max(q.rate, q.valid_from)::DECIMAL(19, 6) AS rate
    FROM (SELECT DISTINCT created_at FROM received) m
    JOIN exchange_rates q ON q.valid_from <= m.created_at AND coalesce(q.valid_to, 'infinity') > m.created_at
    GROUP BY ALL
), routed AS (
    SELECT r.transaction_id, r.amount, r.to_currency,
           CASE WHEN r.currency = r.to_currency THEN 'same'
                WHEN direct.rate IS NOT NULL THEN 'direct'
                WHEN inward.rate * onward.rate IS NOT NULL THEN 'via_base'
                ELSE 'none' END AS route,
           CASE WHEN r.currency = r.to_currency THEN 1
                ELSE coalesce(direct.rate, round(inward.rate * onward.rate, 6)) END::DECIMAL(14, 6) AS rate
    FROM received r
    LEFT JOIN quoted direct
      ON direct.created_at = r.created_at AND direct.from_currency = r.currency AND direct.to_currency = r.to_currency
    LEFT JOIN quoted inward
      ON inward.created_at = r.created_at AND inward.from_currency = r.currency AND inward.to_currency = 'KZT'
    LEFT JOIN quoted onward
      ON onward.created_at = r.created_at AND onward.from_currency = 'KZT' AND onward.to_currency = r.to_currency
)
SELECT transaction_id, to_currency, route, rate, round(amount::DECIMAL(20, 2) * rate, 2)::DECIMAL(24, 2) AS converted
FROM routed

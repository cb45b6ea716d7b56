WITH rates AS (
    SELECT from_currency AS currency, arg_max(rate, valid_from) AS rate
    FROM exchange_rates
    WHERE from_currency IN ('USD', 'EUR', 'RUB') AND to_currency = 'KZT'
      AND valid_from <= '2024-05-31 18:00:00' AND coalesce(valid_to, 'infinity') > '2024-05-31 18:00:00'
    GROUP BY ALL
    UNION ALL
    SELECT 'KZT', 1
), held AS (
    SELECT customer_id, sum(balance::DECIMAL(20, 2) * rate) AS kzt
    FROM bank_accounts JOIN rates USING (currency) WHERE is_active GROUP BY ALL
)
SELECT customer_id, full_name, coalesce(kzt, 0) AS total_balance_kzt,
       rank() OVER (ORDER BY coalesce(kzt, 0) DESC) AS balance_rank
FROM bank_customers LEFT JOIN held USING (customer_id)
ORDER BY total_balance_kzt DESC, customer_id
LIMIT 3

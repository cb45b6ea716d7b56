WITH rates AS (
    SELECT from_currency AS currency, arg_max(rate, valid_from) AS rate
    FROM exchange_rates
    WHERE from_currency IN ('USD', 'EUR', 'RUB') AND to_currency = 'KZT'
      AND valid_from <= '2024-05-31 18:00:00' AND coalesce(valid_to, 'infinity') > '2024-05-31 18:00:00'
    GROUP BY ALL
    UNION ALL
    SELECT 'KZT', 1
), valued AS (
    SELECT account_id, customer_id, currency, balance,
           coalesce(balance::DECIMAL(20, 2) * rate, 0)::DECIMAL(38, 8) AS kzt
    FROM bank_accounts LEFT JOIN rates USING (currency) WHERE is_active
), held AS (
    SELECT customer_id, count(*) AS account_count, sum(kzt) AS kzt,
           string_agg(
               format('{{"currency":{},"balance":{},"balance_kzt":{}}}', coalesce(to_json(currency)::TEXT, 'null'),
                      coalesce(balance::TEXT, 'null'), if(valued.kzt = 0, '0E-8', valued.kzt::TEXT)),
               ',' ORDER BY account_id
           ) AS listed
    FROM valued GROUP BY customer_id
), today AS (
    SELECT a.customer_id, (sum(t.amount_kzt) * 100)::HUGEINT AS cents
    FROM bank_transactions t JOIN bank_accounts a ON a.account_id = t.from_account_id
    WHERE t.type = 'transfer' AND t.status = 'completed' AND t.created_at::DATE = DATE '2024-05-31'
    GROUP BY ALL
)
SELECT customer_id, full_name, status, daily_limit_kzt, coalesce(account_count, 0) AS account_count,
       '[' || coalesce(listed, '{"currency":null,"balance":null,"balance_kzt":0}') || ']' AS accounts,
       coalesce(kzt, 0) AS total_balance_kzt,
       coalesce(round((cents * 100000 // nullif((daily_limit_kzt * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2), 0)
           ::DECIMAL(38, 2) AS limit_used_percent,
       rank() OVER (ORDER BY coalesce(kzt, 0) DESC) AS balance_rank
FROM bank_customers LEFT JOIN held USING (customer_id) LEFT JOIN today USING (customer_id)

WITH days AS (
    SELECT created_at::DATE AS transaction_date, type, count(*) AS transaction_count,
           sum(amount_kzt) AS volume_kzt, (sum(amount_kzt) * 100)::HUGEINT AS cents
    FROM bank_transactions WHERE status = 'completed' GROUP BY ALL
)
SELECT transaction_date, type, transaction_count, volume_kzt, volume_kzt::DOUBLE / transaction_count AS average_kzt,
       (sum(transaction_count) OVER of_type)::BIGINT AS running_count,
       sum(volume_kzt) OVER of_type AS running_volume_kzt,
       sum(volume_kzt) OVER (ORDER BY transaction_date NULLS LAST, type NULLS LAST) AS overall_volume_kzt,
       coalesce(round(
           ((cents - lag(cents) OVER of_type) * 100000 // nullif(lag(cents) OVER of_type, 0))::DECIMAL(30, 0) * 0.001, 2
       ), 0)::DECIMAL(38, 2) AS growth_percent
FROM days
WINDOW of_type AS (PARTITION BY type ORDER BY transaction_date NULLS LAST)

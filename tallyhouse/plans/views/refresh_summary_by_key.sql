WITH sent AS (
    SELECT from_account_id AS account_id, amount_kzt,
           created_at::DATE BETWEEN '2024-05-01' AND '2024-05-30' AS in_old,
           created_at::DATE BETWEEN '2024-05-02' AND '2024-05-31' AS in_new
    FROM bank_transactions WHERE status = 'completed' AND from_account_id IS NOT NULL
), both_periods AS (
    SELECT account_id,
           nullif(count(*) FILTER (in_old), 0) AS old_count, sum(amount_kzt) FILTER (in_old) AS old_volume_kzt,
           nullif(count(*) FILTER (in_new), 0) AS new_count, sum(amount_kzt) FILTER (in_new) AS new_volume_kzt
    FROM sent GROUP BY ALL
)
SELECT account_id,
       CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_count, old_volume_kzt, new_count, new_volume_kzt
FROM both_periods
WHERE old_count IS DISTINCT FROM new_count OR old_volume_kzt IS DISTINCT FROM new_volume_kzt

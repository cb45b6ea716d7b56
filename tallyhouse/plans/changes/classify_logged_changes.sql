WITH log AS (
    SELECT DISTINCT * FROM account_changes
), ends AS (
    SELECT txn_id, min(seq) AS end_seq, arg_min(op, seq) AS how FROM log WHERE op IN ('commit', 'rollback') GROUP BY ALL
), undone AS (
    SELECT r.txn_id, max(s.seq) AS since, r.seq AS until
    FROM log r JOIN log s ON s.txn_id = r.txn_id AND s.savepoint_name = r.savepoint_name AND s.seq < r.seq
    WHERE r.op = 'rollback_to' AND s.op = 'savepoint'
    GROUP BY r.txn_id, r.seq
)
SELECT c.seq, c.txn_id, e.end_seq,
       CASE WHEN c.seq > e.end_seq THEN 'after_end'
            WHEN EXISTS (
                FROM undone u
                WHERE u.txn_id = c.txn_id AND c.seq BETWEEN u.since AND u.until
                  AND (e.end_seq IS NULL OR u.until < e.end_seq)
            ) THEN 'undone'
            WHEN e.how = 'commit' THEN 'committed'
            WHEN e.how = 'rollback' THEN 'rolled_back'
            ELSE 'open' END AS fate
FROM log c LEFT JOIN ends e ON e.txn_id = c.txn_id
WHERE c.op IN ('insert', 'update', 'delete') AND c.account_id IS NOT NULL

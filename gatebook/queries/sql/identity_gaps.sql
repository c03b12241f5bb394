WITH ids AS (
    SELECT 'users' AS table_name, user_id AS id FROM users
    UNION ALL
    SELECT 'login_logs', log_id FROM login_logs
), neighbours AS (
    SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS previous FROM ids
)
SELECT table_name, previous + 1 AS gap_start, id - 1 AS gap_end, id - previous - 1 AS missing_ids
FROM neighbours
WHERE previous + 1 < id

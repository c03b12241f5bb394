SELECT 'users' AS table_name, NULL::DATE AS attempt_date, count(*) AS stored_rows FROM users HAVING count(*) > 0
UNION ALL
SELECT 'login_logs', attempted_at::DATE, count(*) FROM login_logs GROUP BY ALL

SELECT *, attempted_at::DATE AS attempt_date
FROM login_logs
WHERE attempted_at >= TIMESTAMP '2023-12-20 12:00:00' AND attempted_at < TIMESTAMP '2024-01-10 06:00:00'

SELECT user_id, email
FROM users
WHERE is_active AND user_id NOT IN (
    SELECT user_id FROM login_logs
    WHERE is_success
      AND attempted_at >= TIMESTAMP '2024-01-01 00:00:00' AND attempted_at < TIMESTAMP '2024-01-31 00:00:00')

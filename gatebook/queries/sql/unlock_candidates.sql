SELECT user_id, email
FROM users
WHERE is_locked_out AND user_id NOT IN (
    SELECT user_id FROM login_logs
    WHERE NOT is_success
      AND attempted_at >= TIMESTAMP '2024-01-17 00:00:00' AND attempted_at < TIMESTAMP '2024-01-31 00:00:00')

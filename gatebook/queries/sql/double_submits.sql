SELECT log_id, user_id,
       min(log_id) OVER (PARTITION BY user_id, ip_address, email, attempted_at, is_success) AS original_log_id
FROM login_logs
QUALIFY log_id <> original_log_id

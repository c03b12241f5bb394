SELECT u.user_id, u.email, first_name, last_name, role,
       log_id, ip_address, l.email AS attempt_email, attempted_at, is_success
FROM users u LEFT JOIN login_logs l ON l.user_id = u.user_id

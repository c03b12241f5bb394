SELECT log_id, user_id, l.email AS attempt_email, u.email
FROM login_logs l JOIN users u USING (user_id)
WHERE lower(trim(l.email, ' ')) <> lower(trim(u.email, ' '))

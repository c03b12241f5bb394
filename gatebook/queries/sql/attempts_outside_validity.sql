SELECT log_id, user_id, is_success, if(attempted_at < created_at, 'before_creation', 'after_expiry') AS reason
FROM login_logs JOIN users USING (user_id)
WHERE attempted_at < created_at OR attempted_at >= valid_to

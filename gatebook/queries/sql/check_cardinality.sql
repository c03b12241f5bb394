SELECT user_id, email FROM users ANTI JOIN login_logs USING (user_id)

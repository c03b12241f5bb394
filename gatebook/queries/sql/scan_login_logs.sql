SELECT * FROM login_logs

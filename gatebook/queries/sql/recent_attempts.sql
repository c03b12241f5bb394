SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY attempted_at DESC, log_id DESC)::INT AS recency
FROM login_logs
QUALIFY recency <= 5

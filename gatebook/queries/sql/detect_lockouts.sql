SELECT user_id, log_id, attempted_at,
       count(*) OVER (PARTITION BY user_id ORDER BY attempted_at RANGE INTERVAL 15 MINUTE PRECEDING)
           AS failures_in_window
FROM login_logs
WHERE NOT is_success
QUALIFY failures_in_window >= 3

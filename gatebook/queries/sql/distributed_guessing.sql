SELECT log_id, user_id, attempted_at,
       count(*) OVER last_day AS failures_in_window, count(DISTINCT ip_address) OVER last_day AS distinct_ips
FROM login_logs
WHERE NOT is_success
WINDOW last_day AS (PARTITION BY user_id ORDER BY attempted_at RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY distinct_ips >= 5

SELECT log_id, ip_address, attempted_at,
       count(*) OVER so_far AS attempts,
       count(CASE WHEN is_success THEN 1 END) OVER so_far AS successes,
       count(CASE WHEN NOT is_success THEN 1 END) OVER so_far AS failures,
       lag(attempted_at) OVER so_far AS previous_at
FROM login_logs
WINDOW so_far AS (PARTITION BY ip_address ORDER BY attempted_at, log_id)

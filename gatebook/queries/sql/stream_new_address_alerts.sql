WITH entries AS (
    SELECT log_id, user_id, ip_address, attempted_at FROM login_logs WHERE is_success
    QUALIFY row_number() OVER (PARTITION BY user_id, ip_address ORDER BY attempted_at, log_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY attempted_at, log_id) - 1 AS known_ips
FROM entries
QUALIFY known_ips > 0

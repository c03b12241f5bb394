WITH ordered AS (
    SELECT *, bool_or(is_success) OVER (PARTITION BY user_id ORDER BY attempted_at DESC, log_id DESC) AS settled
    FROM login_logs
)
SELECT user_id, count(*) AS attempts, max(attempted_at) AS last_attempt_at,
       max(attempted_at) FILTER (is_success) AS last_success_at,
       last(ip_address ORDER BY attempted_at, log_id) FILTER (is_success) AS last_success_ip,
       count(*) FILTER (NOT settled) AS failures_since_success
FROM ordered
GROUP BY user_id

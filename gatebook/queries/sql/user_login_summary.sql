SELECT u.user_id, u.email, u.first_name || ' ' || u.last_name AS full_name, u.role,
       count(l.log_id) AS attempts,
       count(*) FILTER (l.is_success) AS successes,
       count(*) FILTER (NOT l.is_success) AS failures,
       count(DISTINCT l.ip_address) AS distinct_ips,
       max(l.attempted_at) FILTER (l.is_success) AS last_success_at,
       max(l.attempted_at) FILTER (NOT l.is_success) AS last_failure_at
FROM users u LEFT JOIN login_logs l ON l.user_id = u.user_id
GROUP BY ALL

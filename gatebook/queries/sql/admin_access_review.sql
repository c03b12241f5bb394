WITH shared AS (
    SELECT ip_address FROM login_logs WHERE is_success GROUP BY ALL HAVING count(DISTINCT user_id) > 1
)
SELECT user_id,
       count(*) FILTER (is_success) AS successes,
       count(*) FILTER (NOT is_success) AS failures,
       count(*) FILTER (is_success AND attempted_at >= valid_to) AS successes_after_expiry,
       count(DISTINCT ip_address) FILTER (is_success) AS success_ips,
       count(DISTINCT ip_address) FILTER (is_success AND ip_address IN (FROM shared)) AS shared_ips,
       max(attempted_at) FILTER (is_success) AS last_success_at,
       last(ip_address ORDER BY attempted_at, log_id) FILTER (is_success) AS last_success_ip
FROM users LEFT JOIN login_logs USING (user_id)
WHERE role = 'A'
GROUP BY user_id

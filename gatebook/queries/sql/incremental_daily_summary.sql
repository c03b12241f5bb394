SELECT attempted_at::DATE AS attempt_date, user_id,
       count(*) AS attempts, count(*) FILTER (is_success) AS successes, count(*) FILTER (NOT is_success) AS failures,
       count(DISTINCT ip_address) AS distinct_ips, max(attempted_at) AS last_at
FROM login_logs
GROUP BY ALL

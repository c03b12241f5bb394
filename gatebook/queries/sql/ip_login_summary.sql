SELECT ip_address,
       count(*) AS attempts, count(*) FILTER (is_success) AS successes, count(*) FILTER (NOT is_success) AS failures,
       failures / attempts AS failure_rate, count(DISTINCT user_id) AS distinct_users,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM login_logs
GROUP BY ip_address

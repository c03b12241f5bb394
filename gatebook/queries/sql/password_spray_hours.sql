SELECT ip_address, date_trunc('hour', attempted_at) AS hour_start,
       count(*) AS attempts, count(*) FILTER (NOT is_success) AS failures,
       count(DISTINCT user_id) FILTER (NOT is_success) AS failed_users,
       count(DISTINCT user_id) FILTER (is_success) AS entered_users
FROM login_logs
GROUP BY ALL
HAVING failed_users >= 5 AND 5 * failures >= 4 * attempts

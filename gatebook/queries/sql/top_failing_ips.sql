SELECT ip_address, count(*) AS failures, count(DISTINCT user_id) AS failed_users,
       row_number() OVER (ORDER BY failures DESC, ip_address)::INT AS rank
FROM login_logs
WHERE NOT is_success
GROUP BY ip_address
HAVING failed_users >= 3
QUALIFY rank <= 100

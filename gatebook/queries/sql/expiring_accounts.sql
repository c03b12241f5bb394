SELECT u.user_id, u.email, u.valid_to, count(l.log_id) AS recent_successes
FROM users u LEFT JOIN login_logs l
  ON l.user_id = u.user_id AND l.is_success
 AND l.attempted_at >= TIMESTAMP '2024-01-01 00:00:00' AND l.attempted_at < TIMESTAMP '2024-01-31 00:00:00'
WHERE u.is_active AND u.valid_to > TIMESTAMP '2024-01-31 00:00:00' AND u.valid_to <= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY ALL

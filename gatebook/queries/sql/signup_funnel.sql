WITH accounts AS (
    SELECT u.user_id, u.created_at, u.is_verified, min(l.attempted_at) AS first_at,
           count(DISTINCT l.attempted_at::DATE) AS days
    FROM users u LEFT JOIN login_logs l
      ON l.user_id = u.user_id AND l.is_success AND u.is_verified AND l.attempted_at >= u.created_at
    WHERE u.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('week', created_at)::DATE AS signup_week, count(*) AS users,
       count(*) FILTER (is_verified) AS verified,
       count(first_at) AS logged_in,
       count(*) FILTER (days > 1) AS returned,
       median((epoch_us(first_at) - epoch_us(created_at)) / 1e6) AS median_wait_seconds
FROM accounts
GROUP BY ALL

WITH placed AS (
    SELECT l.*, if(c.change_id IS NULL, u.country, c.value) AS country
    FROM login_logs l
    JOIN users u ON u.user_id = l.user_id
    LEFT JOIN (FROM profile_changes WHERE field = 'country' AND coalesce(length(value), 0) <= 60) c
      ON c.user_id = l.user_id AND c.changed_at <= l.attempted_at
    QUALIFY row_number() OVER (PARTITION BY l.log_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
)
SELECT date_trunc('month', attempted_at)::DATE AS month_start, country,
       count(*) AS attempts, count(*) FILTER (is_success) AS successes, count(*) FILTER (NOT is_success) AS failures,
       count(DISTINCT user_id) AS distinct_users
FROM placed
GROUP BY ALL

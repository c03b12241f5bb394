WITH accounts AS (
    SELECT user_id, created_at, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, attempted_at::DATE)::INT AS month_offset, cohort_users,
       count(DISTINCT user_id) AS retained_users, retained_users / cohort_users AS retention
FROM accounts JOIN login_logs USING (user_id)
WHERE is_success AND attempted_at >= created_at
GROUP BY cohort_month, month_offset, cohort_users

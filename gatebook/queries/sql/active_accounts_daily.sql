WITH active AS (
    SELECT DISTINCT user_id, attempted_at::DATE AS day, min(attempted_at) OVER (PARTITION BY user_id)::DATE AS first_day
    FROM login_logs WHERE is_success
), covered AS (
    SELECT *, day + unnest(range(30))::INT AS activity_date FROM active
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS first_time,
       count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM covered
WHERE activity_date <= (SELECT max(day) FROM active)
GROUP BY activity_date

WITH gaps AS (
    SELECT *, attempted_at > lag(attempted_at) OVER account + INTERVAL 30 MINUTE AS opens
    FROM login_logs
    WINDOW account AS (PARTITION BY user_id ORDER BY attempted_at, log_id)
), numbered AS (
    SELECT *,
           1 + count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY user_id ORDER BY attempted_at, log_id) AS visit_no
    FROM gaps
)
SELECT user_id, visit_no, min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (is_success) AS successes, count(*) FILTER (NOT is_success) AS failures,
       min(attempted_at) FILTER (is_success) AS entered_at
FROM numbered
GROUP BY ALL

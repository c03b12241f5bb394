WITH placed AS (
    SELECT is_success,
           time_bucket(INTERVAL 15 MINUTE, attempted_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM login_logs
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS attempts, count(*) FILTER (is_success) AS successes, count(*) FILTER (NOT is_success) AS failures
FROM placed
GROUP BY ALL

WITH runs AS (
    SELECT *, count(CASE WHEN is_success THEN 1 END) OVER (PARTITION BY user_id ORDER BY attempted_at, log_id) AS run,
           count(CASE WHEN is_success THEN 1 END) OVER (PARTITION BY user_id) AS last_run
    FROM login_logs
)
SELECT user_id, first(log_id ORDER BY attempted_at, log_id) AS first_log_id, min(attempted_at) AS started_at,
       max(attempted_at) AS ended_at, count(*) AS failures, run < last_run AS ended_by_success
FROM runs
WHERE NOT is_success
GROUP BY user_id, run, last_run
HAVING count(*) >= 3

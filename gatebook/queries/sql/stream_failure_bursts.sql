WITH gaps AS (
    SELECT *, attempted_at > lag(attempted_at) OVER (PARTITION BY ip_address ORDER BY attempted_at, log_id)
                             + INTERVAL 30 MINUTE AS opens
    FROM login_logs WHERE NOT is_success
), numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY ip_address ORDER BY attempted_at, log_id) AS burst
    FROM gaps
)
SELECT ip_address, min(attempted_at) AS first_at, max(attempted_at) AS last_at, count(*) AS failures
FROM numbered
GROUP BY ip_address, burst

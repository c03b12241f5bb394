WITH triggered AS (
    SELECT user_id FROM login_logs
    WHERE NOT is_success AND attempted_at <= TIMESTAMP '2024-01-31 00:00:00'
    QUALIFY attempted_at <= lag(attempted_at, 2) OVER (PARTITION BY user_id ORDER BY attempted_at) + INTERVAL 15 MINUTE
), marked AS (
    SELECT *, is_locked_out IS NOT TRUE AND user_id IN (FROM triggered) AS locks FROM users
)
SELECT * EXCLUDE (locks) REPLACE (
    if(locks, true, is_locked_out) AS is_locked_out,
    if(locks, TIMESTAMP '2024-01-31 00:00:00', updated_at) AS updated_at)
FROM marked

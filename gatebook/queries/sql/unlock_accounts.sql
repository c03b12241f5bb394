WITH released AS (
    SELECT user_id, TIMESTAMP '2024-01-31 00:00:00' AS released_at FROM users
    WHERE is_locked_out AND user_id NOT IN (
        SELECT user_id FROM login_logs
        WHERE NOT is_success
          AND attempted_at BETWEEN TIMESTAMP '2024-01-17 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00')
), triggered AS (
    SELECT user_id FROM login_logs JOIN released USING (user_id)
    WHERE NOT is_success AND attempted_at > released_at AND attempted_at <= released_at + INTERVAL 1 DAY
    QUALIFY attempted_at <= lag(attempted_at, 2) OVER (PARTITION BY user_id ORDER BY attempted_at) + INTERVAL 15 MINUTE
), marked AS (
    SELECT users.*,
           CASE WHEN released_at IS NULL THEN 'kept' WHEN user_id IN (FROM triggered) THEN 'relocked'
                ELSE 'unlocked' END AS action,
           released_at
    FROM users LEFT JOIN released USING (user_id)
)
SELECT * REPLACE (
    if(action = 'kept', is_locked_out, action = 'relocked') AS is_locked_out,
    CASE action WHEN 'kept' THEN updated_at WHEN 'unlocked' THEN released_at
                ELSE released_at + INTERVAL 1 DAY END AS updated_at)
FROM marked

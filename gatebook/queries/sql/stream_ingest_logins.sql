WITH firsts AS (
    SELECT * EXCLUDE (received_at), concat_ws(',',
        CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'foreign_key:user_id' END,
        CASE WHEN length(email) > 255 THEN 'length:email' END,
        CASE WHEN length(ip_address) > 45 THEN 'length:ip_address' END,
        CASE WHEN attempted_at IS NULL THEN 'not_null:attempted_at' END,
        CASE WHEN email IS NULL THEN 'not_null:email' END,
        CASE WHEN ip_address IS NULL THEN 'not_null:ip_address' END,
        CASE WHEN is_success IS NULL THEN 'not_null:is_success' END,
        CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
        CASE WHEN log_id IS NULL THEN 'primary_key:log_id' END) AS reasons
    FROM login_feed
    QUALIFY log_id IS NULL OR attempted_at IS NULL
         OR row_number() OVER (PARTITION BY log_id, attempted_at IS NULL ORDER BY row_ref) = 1
)
SELECT f.*, CASE
    WHEN reasons <> '' THEN 'rejected'
    WHEN l.log_id IS NULL THEN 'appended'
    WHEN (f.user_id, f.ip_address, f.email, f.attempted_at, f.is_success)
       = (l.user_id, l.ip_address, l.email, l.attempted_at, l.is_success) THEN 'already_stored'
    ELSE 'conflict' END AS outcome
FROM firsts f LEFT JOIN login_logs l ON l.log_id = f.log_id

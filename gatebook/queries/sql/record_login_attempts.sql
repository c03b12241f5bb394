WITH checked AS (
    SELECT * REPLACE (coalesce(attempted_at, TIMESTAMP '2024-01-31 00:00:00') AS attempted_at),
           (SELECT min(user_id) FROM users u WHERE lower(trim(u.email, ' ')) = lower(trim(a.email, ' '))) AS user_id,
           concat_ws(',',
               CASE WHEN length(email) > 255 THEN 'length:email' END,
               CASE WHEN length(ip_address) > 45 THEN 'length:ip_address' END,
               CASE WHEN email IS NULL THEN 'not_null:email' END,
               CASE WHEN ip_address IS NULL THEN 'not_null:ip_address' END,
               CASE WHEN is_success IS NULL THEN 'not_null:is_success' END) AS reasons
    FROM login_attempts a
), decided AS (
    SELECT *,
           CASE WHEN reasons <> '' THEN 'rejected' WHEN user_id IS NULL THEN 'unresolved' ELSE 'recorded' END AS outcome
    FROM checked
)
SELECT row_ref, outcome, reasons,
       CASE WHEN outcome = 'recorded' THEN (SELECT coalesce(max(log_id), 0) FROM login_logs)
           + row_number() OVER (PARTITION BY outcome ORDER BY attempted_at, row_ref) END AS log_id,
       user_id, ip_address, email, attempted_at, is_success
FROM decided

WITH front_end AS (
    SELECT (SELECT min(user_id) FROM users u WHERE lower(trim(u.email, ' ')) = lower(trim(a.email, ' '))) AS user_id,
           ip_address, email, coalesce(attempted_at, TIMESTAMP '2024-01-31 00:00:00') AS attempted_at, is_success,
           'front_end' AS origin, row_ref AS source_ref, NULL::BIGINT AS sender_log_id
    FROM login_attempts a
), feed AS (
    SELECT user_id, ip_address, email, attempted_at, is_success, 'feed', row_ref, log_id
    FROM login_feed SEMI JOIN users USING (user_id) ANTI JOIN login_logs USING (log_id)
    WHERE log_id IS NOT NULL AND attempted_at IS NOT NULL
), added AS (
    SELECT * FROM (FROM front_end UNION ALL FROM feed)
    WHERE user_id IS NOT NULL AND is_success IS NOT NULL AND length(ip_address) <= 45 AND length(email) <= 255
    QUALIFY sender_log_id IS NULL OR row_number() OVER (PARTITION BY sender_log_id ORDER BY source_ref) = 1
)
SELECT (SELECT coalesce(max(log_id), 0) FROM login_logs)
       + row_number() OVER (ORDER BY if(origin = 'front_end', attempted_at, NULL) NULLS LAST, source_ref) AS log_id, *
FROM added
UNION ALL
SELECT *, 'stored', NULL, NULL FROM login_logs

SELECT row_ref, attempted_at,
       (SELECT coalesce(max(log_id), 0) FROM login_logs)
           + row_number() OVER (ORDER BY attempted_at NULLS FIRST, row_ref) AS log_id
FROM login_attempts

SELECT user_id, email,
       CASE WHEN NOT EXISTS (FROM deletion_requests r WHERE r.user_id = u.user_id) THEN 'kept'
            WHEN user_id IN (SELECT user_id FROM login_logs) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM users u

WITH happened AS (
    SELECT user_id, created_at AS event_at, 1 AS place, 'created' AS kind, NULL::BIGINT AS source_id FROM users
    UNION SELECT user_id, submitted_at, 2, 'token_submitted', NULL FROM token_submissions
    UNION SELECT user_id, attempted_at, 3, 'login_failed', log_id FROM login_logs WHERE NOT is_success
    UNION SELECT user_id, attempted_at, 4, 'login_succeeded', log_id FROM login_logs WHERE is_success
    UNION SELECT user_id, changed_at, 5, 'profile_changed', change_id FROM profile_changes
    UNION SELECT user_id, requested_at, 6, 'deletion_requested', NULL FROM deletion_requests
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_at, place, source_id) AS event_no,
       event_at, kind, source_id
FROM happened SEMI JOIN users USING (user_id)
WHERE event_at IS NOT NULL

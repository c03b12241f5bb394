SELECT user_id,
       concat_ws(',', if(is_locked_out, 'locked', NULL), if(is_active, NULL, 'inactive'),
                 if(is_verified, NULL, 'unverified')) AS states,
       count(*) AS successes, max(attempted_at) AS last_success_at
FROM users JOIN login_logs USING (user_id)
WHERE is_success AND (attempted_at > updated_at OR updated_at IS NULL) AND states <> ''
GROUP BY ALL

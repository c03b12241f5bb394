WITH verified AS (
    SELECT u.user_id, min(s.submitted_at) AS verified_at
    FROM users u JOIN token_submissions s
      ON s.user_id = u.user_id AND lower(trim(s.token, ' ')) = lower(trim(u.verification_token, ' '))
    WHERE s.submitted_at < u.verification_token_expiry AND u.is_verified IS NOT TRUE
    GROUP BY ALL
)
SELECT * FROM users ANTI JOIN verified USING (user_id)
UNION ALL
SELECT u.* REPLACE (true AS is_verified, true AS is_active, NULL AS verification_token,
                    NULL AS verification_token_expiry, greatest(updated_at, verified_at) AS updated_at)
FROM users u JOIN verified USING (user_id)

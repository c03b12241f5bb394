WITH decided AS (
    SELECT s.user_id, s.submitted_at, CASE
        WHEN s.user_id IS NULL OR s.token IS NULL OR s.submitted_at IS NULL THEN 'incomplete'
        WHEN u.user_id IS NULL THEN 'unknown_account'
        WHEN lower(trim(s.token, ' ')) = lower(trim(u.verification_token, ' '))
            THEN if(s.submitted_at < u.verification_token_expiry, 'in_time', 'too_late')
        WHEN lower(trim(s.token, ' ')) IN (SELECT lower(trim(verification_token, ' ')) FROM users) THEN 'other_account'
        WHEN u.is_verified AND u.verification_token IS NULL
         AND regexp_full_match(trim(s.token, ' '), '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN 'already_verified'
        ELSE 'unknown_token' END AS outcome
    FROM token_submissions s LEFT JOIN users u ON u.user_id = s.user_id
)
SELECT date_trunc('week', submitted_at)::DATE AS week_start, outcome,
       count(*) AS submissions, count(DISTINCT user_id) AS distinct_users
FROM decided
GROUP BY ALL

WITH triggered AS (
    SELECT user_id FROM login_logs
    WHERE NOT is_success AND attempted_at <= TIMESTAMP '2024-01-31 00:00:00'
    QUALIFY attempted_at <= lag(attempted_at, 2) OVER (PARTITION BY user_id ORDER BY attempted_at) + INTERVAL 15 MINUTE
), proven AS (
    SELECT *, is_verified IS NOT TRUE AND EXISTS (
        FROM token_submissions s
        WHERE s.user_id = u.user_id AND lower(trim(s.token, ' ')) = lower(trim(u.verification_token, ' '))
          AND s.submitted_at < u.verification_token_expiry AND s.submitted_at <= TIMESTAMP '2024-01-31 00:00:00'
    ) AS verifies
    FROM users u
), marked AS (
    SELECT *,
           NOT verifies AND verification_token IS NOT NULL
               AND (verification_token_expiry > TIMESTAMP '2024-01-31 00:00:00') IS NOT TRUE AS clears,
           ((verifies OR is_active) AND valid_to <= TIMESTAMP '2024-01-31 00:00:00') IS TRUE AS expires,
           is_locked_out IS NOT TRUE AND user_id IN (FROM triggered) AS locks
    FROM proven
)
SELECT * EXCLUDE (verifies, clears, expires, locks) REPLACE (
           if(verifies, true, is_verified) AS is_verified,
           if(verifies OR clears, NULL, verification_token) AS verification_token,
           if(verifies OR clears, NULL, verification_token_expiry) AS verification_token_expiry,
           CASE WHEN expires THEN false WHEN verifies THEN true ELSE is_active END AS is_active,
           if(locks, true, is_locked_out) AS is_locked_out,
           if(verifies OR clears OR expires OR locks, TIMESTAMP '2024-01-31 00:00:00', updated_at) AS updated_at),
       concat_ws(',', if(verifies, 'verify', NULL), if(clears, 'clear', NULL), if(expires, 'expire', NULL),
                 if(locks, 'lock', NULL)) AS actions
FROM marked

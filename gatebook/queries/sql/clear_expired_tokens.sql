WITH marked AS (
    SELECT *, verification_token IS NOT NULL
              AND (verification_token_expiry > TIMESTAMP '2024-01-31 00:00:00') IS NOT TRUE AS dead
    FROM users
)
SELECT * EXCLUDE (dead) REPLACE (
    if(dead, NULL, verification_token) AS verification_token,
    if(dead, NULL, verification_token_expiry) AS verification_token_expiry,
    if(dead, TIMESTAMP '2024-01-31 00:00:00', updated_at) AS updated_at)
FROM marked

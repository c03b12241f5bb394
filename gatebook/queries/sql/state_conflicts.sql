SELECT user_id, 'active_unverified' AS conflict FROM users WHERE is_active AND is_verified IS NOT TRUE
UNION ALL
SELECT user_id, 'verified_with_token' FROM users WHERE is_verified AND verification_token IS NOT NULL
UNION ALL
SELECT user_id, 'token_without_expiry'
FROM users WHERE verification_token IS NOT NULL AND verification_token_expiry IS NULL
UNION ALL
SELECT user_id, 'updated_before_created' FROM users WHERE updated_at < created_at

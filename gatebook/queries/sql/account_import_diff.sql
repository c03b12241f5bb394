WITH compared AS (
    SELECT i.row_ref, i.user_id, u.user_id IS NOT NULL AS is_stored, concat_ws(',',
        CASE WHEN i.address IS DISTINCT FROM u.address THEN 'address' END,
        CASE WHEN i.city IS DISTINCT FROM u.city THEN 'city' END,
        CASE WHEN i.country IS DISTINCT FROM u.country THEN 'country' END,
        CASE WHEN i.created_at IS DISTINCT FROM u.created_at THEN 'created_at' END,
        CASE WHEN i.email IS DISTINCT FROM u.email THEN 'email' END,
        CASE WHEN i.first_name IS DISTINCT FROM u.first_name THEN 'first_name' END,
        CASE WHEN i.is_active IS DISTINCT FROM u.is_active THEN 'is_active' END,
        CASE WHEN i.is_locked_out IS DISTINCT FROM u.is_locked_out THEN 'is_locked_out' END,
        CASE WHEN i.is_verified IS DISTINCT FROM u.is_verified THEN 'is_verified' END,
        CASE WHEN i.last_name IS DISTINCT FROM u.last_name THEN 'last_name' END,
        CASE WHEN i.password_hash IS DISTINCT FROM u.password_hash THEN 'password_hash' END,
        CASE WHEN i.phone_number IS DISTINCT FROM u.phone_number THEN 'phone_number' END,
        CASE WHEN i.postal_code IS DISTINCT FROM u.postal_code THEN 'postal_code' END,
        CASE WHEN i.role IS DISTINCT FROM u.role THEN 'role' END,
        CASE WHEN i.salt IS DISTINCT FROM u.salt THEN 'salt' END,
        CASE WHEN i.updated_at IS DISTINCT FROM u.updated_at THEN 'updated_at' END,
        CASE WHEN i.verification_token IS DISTINCT FROM u.verification_token THEN 'verification_token' END,
        CASE WHEN i.verification_token_expiry IS DISTINCT FROM u.verification_token_expiry
             THEN 'verification_token_expiry' END) AS differing
    FROM user_imports i LEFT JOIN users u ON u.user_id = i.user_id
)
SELECT row_ref, user_id,
       CASE WHEN user_id IS NULL THEN 'no_id' WHEN NOT is_stored THEN 'new'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       if(is_stored, differing, '') AS changed_columns
FROM compared

WITH requests AS (
    SELECT i.*, lower(trim(i.email, ' ')) AS email_key FROM user_imports i JOIN users u USING (user_id)
    WHERE i.updated_at IS NOT NULL AND (u.updated_at IS NULL OR i.updated_at > u.updated_at)
), passwords AS (
    SELECT * FROM requests WHERE length(password_hash) <= 128 AND length(salt) <= 50
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, row_ref DESC) = 1
), wanted_emails AS (
    SELECT * FROM requests r
    WHERE length(email) <= 255
      AND NOT EXISTS (FROM users u WHERE lower(trim(u.email, ' ')) = r.email_key AND u.user_id <> r.user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, row_ref DESC) = 1
), emails AS (
    SELECT * FROM wanted_emails QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY updated_at, row_ref) = 1
), compared AS (
    SELECT u.*, e AS new_email, p AS new_password, e.email <> u.email AS email_differs,
           p.password_hash <> u.password_hash OR p.salt <> u.salt AS password_differs,
           e.email_key <> lower(trim(u.email, ' ')) AS moved
    FROM users u LEFT JOIN emails e ON e.user_id = u.user_id LEFT JOIN passwords p ON p.user_id = u.user_id
)
SELECT * EXCLUDE (new_email, new_password, email_differs, password_differs, moved) REPLACE (
    coalesce(new_email.email, email) AS email,
    coalesce(new_password.password_hash, password_hash) AS password_hash,
    coalesce(new_password.salt, salt) AS salt,
    if(moved, false, is_verified) AS is_verified,
    if(moved, NULL, verification_token) AS verification_token,
    if(moved, NULL, verification_token_expiry) AS verification_token_expiry,
    coalesce(greatest(if(email_differs, new_email.updated_at, NULL),
                      if(password_differs, new_password.updated_at, NULL)), updated_at) AS updated_at),
    concat_ws(',', if(email_differs, 'email', NULL), if(password_differs, 'password', NULL)) AS changed
FROM compared

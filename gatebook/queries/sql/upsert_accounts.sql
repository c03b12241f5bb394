WITH latest AS (
    SELECT *, lower(trim(email, ' ')) AS email_key
    FROM user_imports
    WHERE user_id IS NOT NULL AND role IN ('A', 'C')
      AND length(email) <= 255 AND length(password_hash) <= 128 AND length(salt) <= 50
      AND length(first_name) <= 50 AND length(last_name) <= 50
      AND coalesce(length(phone_number), 0) <= 20 AND coalesce(length(address), 0) <= 255
      AND coalesce(length(postal_code), 0) <= 10 AND coalesce(length(city), 0) <= 50
      AND coalesce(length(country), 0) <= 60
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, row_ref DESC) = 1
), winners AS (
    SELECT i.* EXCLUDE (row_ref, email_key) REPLACE (i.created_at + INTERVAL 6 MONTH AS valid_to),
           if(u.user_id IS NULL, 'inserted', 'updated') AS action
    FROM latest i LEFT JOIN users u ON u.user_id = i.user_id
    WHERE (u.user_id IS NULL OR i.updated_at > coalesce(u.updated_at, '-infinity'))
      AND NOT EXISTS (FROM users o WHERE lower(trim(o.email, ' ')) = i.email_key AND o.user_id <> i.user_id)
    QUALIFY row_number() OVER (PARTITION BY i.email_key ORDER BY i.row_ref) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM users ANTI JOIN winners USING (user_id)

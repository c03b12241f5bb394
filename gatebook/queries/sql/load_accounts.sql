WITH filled AS (
    SELECT * REPLACE (
        coalesce(role, CASE WHEN 'role' IN omitted THEN 'C' END) AS role,
        coalesce(is_verified, CASE WHEN 'is_verified' IN omitted THEN '0' END) AS is_verified,
        coalesce(is_active, CASE WHEN 'is_active' IN omitted THEN '0' END) AS is_active,
        coalesce(is_locked_out, CASE WHEN 'is_locked_out' IN omitted THEN '0' END) AS is_locked_out,
        coalesce(created_at, CASE WHEN 'created_at' IN omitted THEN '2024-01-31 00:00:00' END) AS created_at,
        coalesce(updated_at, CASE WHEN 'updated_at' IN omitted THEN '2024-01-31 00:00:00' END) AS updated_at)
    FROM signups
), typed AS (
    SELECT f AS sent, * REPLACE (
        CASE WHEN lower(trim(is_verified, ' ')) IN ('0', '1', 'false', 'true')
             THEN trim(is_verified, ' ')::BOOLEAN END AS is_verified,
        CASE WHEN regexp_full_match(trim(verification_token, ' '), '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
             THEN lower(trim(verification_token, ' ')) END AS verification_token,
        CASE WHEN regexp_full_match(trim(verification_token_expiry, ' '),
                                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND trim(verification_token_expiry, ' ') >= '0001'
             THEN try_cast(trim(verification_token_expiry, ' ') AS TIMESTAMP) END AS verification_token_expiry,
        CASE WHEN lower(trim(is_active, ' ')) IN ('0', '1', 'false', 'true')
             THEN trim(is_active, ' ')::BOOLEAN END AS is_active,
        CASE WHEN lower(trim(is_locked_out, ' ')) IN ('0', '1', 'false', 'true')
             THEN trim(is_locked_out, ' ')::BOOLEAN END AS is_locked_out,
        CASE WHEN regexp_full_match(trim(created_at, ' '),
                                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND trim(created_at, ' ') >= '0001'
             THEN try_cast(trim(created_at, ' ') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(trim(updated_at, ' '),
                                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND trim(updated_at, ' ') >= '0001'
             THEN try_cast(trim(updated_at, ' ') AS TIMESTAMP) END AS updated_at)
    FROM filled f
), checked AS (
    SELECT *, lower(trim(email, ' ')) AS email_key, concat_ws(',',
        CASE WHEN role NOT IN ('A', 'C') THEN 'domain:role' END,
        CASE WHEN length(address) > 255 THEN 'length:address' END,
        CASE WHEN length(city) > 50 THEN 'length:city' END,
        CASE WHEN length(country) > 60 THEN 'length:country' END,
        CASE WHEN length(email) > 255 THEN 'length:email' END,
        CASE WHEN length(first_name) > 50 THEN 'length:first_name' END,
        CASE WHEN length(last_name) > 50 THEN 'length:last_name' END,
        CASE WHEN length(password_hash) > 128 THEN 'length:password_hash' END,
        CASE WHEN length(phone_number) > 20 THEN 'length:phone_number' END,
        CASE WHEN length(postal_code) > 10 THEN 'length:postal_code' END,
        CASE WHEN length(role) > 1 THEN 'length:role' END,
        CASE WHEN length(salt) > 50 THEN 'length:salt' END,
        CASE WHEN email IS NULL THEN 'not_null:email' END,
        CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
        CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
        CASE WHEN password_hash IS NULL THEN 'not_null:password_hash' END,
        CASE WHEN role IS NULL THEN 'not_null:role' END,
        CASE WHEN salt IS NULL THEN 'not_null:salt' END,
        CASE WHEN sent.created_at IS NOT NULL AND created_at IS NULL THEN 'type:created_at' END,
        CASE WHEN sent.is_active IS NOT NULL AND is_active IS NULL THEN 'type:is_active' END,
        CASE WHEN sent.is_locked_out IS NOT NULL AND is_locked_out IS NULL THEN 'type:is_locked_out' END,
        CASE WHEN sent.is_verified IS NOT NULL AND is_verified IS NULL THEN 'type:is_verified' END,
        CASE WHEN sent.updated_at IS NOT NULL AND updated_at IS NULL THEN 'type:updated_at' END,
        CASE WHEN sent.verification_token IS NOT NULL AND verification_token IS NULL
             THEN 'type:verification_token' END,
        CASE WHEN sent.verification_token_expiry IS NOT NULL AND verification_token_expiry IS NULL
             THEN 'type:verification_token_expiry' END) AS broken
    FROM typed
), decided AS (
    SELECT *, CASE
        WHEN broken <> '' THEN broken
        WHEN email_key IN (SELECT lower(trim(email, ' ')) FROM users)
          OR row_number() OVER (PARTITION BY email_key, broken ORDER BY row_ref) > 1 THEN 'unique:email'
        ELSE '' END AS reasons
    FROM checked
)
SELECT row_ref, reasons,
       (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY row_ref) AS user_id,
       email, role, is_verified, verification_token, verification_token_expiry, is_active, is_locked_out,
       created_at, updated_at, created_at + INTERVAL 6 MONTH AS valid_to
FROM decided WHERE reasons = ''
UNION ALL BY NAME
SELECT row_ref, reasons FROM decided WHERE reasons <> ''

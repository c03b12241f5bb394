WITH RECURSIVE checked AS (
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
        CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
        CASE WHEN NOT regexp_full_match(trim(verification_token, ' '),
                                        '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
             THEN 'type:verification_token' END) AS broken
    FROM user_imports
), contests AS (
    SELECT row_ref, user_id, email_key, false AS won FROM checked
    WHERE broken = '' AND user_id NOT IN (SELECT user_id FROM users)
      AND email_key NOT IN (SELECT lower(trim(email, ' ')) FROM users)
    UNION ALL
    SELECT * FROM (
        SELECT row_ref, user_id, email_key,
               row_ref = least(min(row_ref) OVER (PARTITION BY user_id),
                               min(row_ref) OVER (PARTITION BY email_key)) AS wins
        FROM contests WHERE NOT won)
    QUALIFY wins OR NOT (bool_or(wins) OVER (PARTITION BY user_id) OR bool_or(wins) OVER (PARTITION BY email_key))
), decided AS (
    SELECT *, CASE
        WHEN broken <> '' THEN broken
        WHEN row_ref IN (SELECT row_ref FROM contests WHERE won) THEN ''
        WHEN user_id IN (SELECT user_id FROM users)
          OR user_id IN (SELECT user_id FROM contests c WHERE won AND c.row_ref < checked.row_ref)
            THEN 'primary_key:user_id'
        ELSE 'unique:email' END AS reasons
    FROM checked
)
SELECT row_ref, if(reasons = '', 'accepted', 'rejected') AS outcome, reasons, user_id, email,
       created_at + INTERVAL 6 MONTH AS valid_to
FROM decided

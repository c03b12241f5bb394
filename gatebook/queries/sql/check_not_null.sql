WITH named AS (
    SELECT 'user_imports' AS table_name, row_ref, unnest([
        CASE WHEN email IS NULL THEN 'email' END,
        CASE WHEN password_hash IS NULL THEN 'password_hash' END,
        CASE WHEN salt IS NULL THEN 'salt' END,
        CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN last_name IS NULL THEN 'last_name' END,
        CASE WHEN role IS NULL THEN 'role' END]) AS column_name
    FROM user_imports
    UNION ALL
    SELECT 'login_feed', row_ref, unnest([
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN ip_address IS NULL THEN 'ip_address' END,
        CASE WHEN email IS NULL THEN 'email' END,
        CASE WHEN attempted_at IS NULL THEN 'attempted_at' END,
        CASE WHEN is_success IS NULL THEN 'is_success' END])
    FROM login_feed
)
SELECT table_name, row_ref, 'not_null' AS rule, column_name FROM named WHERE column_name IS NOT NULL

WITH imports AS (
    SELECT 'user_imports' AS table_name, count(*) AS total_rows,
           count(*) - count(email) AS "not_null:email",
           count(*) - count(password_hash) AS "not_null:password_hash",
           count(*) - count(salt) AS "not_null:salt",
           count(*) - count(first_name) AS "not_null:first_name",
           count(*) - count(last_name) AS "not_null:last_name",
           count(*) - count(role) AS "not_null:role",
           count(*) FILTER (length(email) > 255) AS "length:email",
           count(*) FILTER (length(password_hash) > 128) AS "length:password_hash",
           count(*) FILTER (length(salt) > 50) AS "length:salt",
           count(*) FILTER (length(first_name) > 50) AS "length:first_name",
           count(*) FILTER (length(last_name) > 50) AS "length:last_name",
           count(*) FILTER (length(role) > 1) AS "length:role",
           count(*) FILTER (length(phone_number) > 20) AS "length:phone_number",
           count(*) FILTER (length(address) > 255) AS "length:address",
           count(*) FILTER (length(postal_code) > 10) AS "length:postal_code",
           count(*) FILTER (length(city) > 50) AS "length:city",
           count(*) FILTER (length(country) > 60) AS "length:country",
           count(*) FILTER (role NOT IN ('A', 'C')) AS "domain:role",
           count(*) FILTER (user_id IS NULL OR same_id > 1) AS "primary_key:user_id",
           count(email) FILTER (same_email > 1) AS "unique:email"
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS same_id,
                 count(*) OVER (PARTITION BY lower(trim(email, ' '))) AS same_email
          FROM user_imports)
), feed AS (
    SELECT 'login_feed' AS table_name, count(*) AS total_rows,
           count(*) - count(user_id) AS "not_null:user_id",
           count(*) - count(ip_address) AS "not_null:ip_address",
           count(*) - count(email) AS "not_null:email",
           count(*) - count(attempted_at) AS "not_null:attempted_at",
           count(*) - count(is_success) AS "not_null:is_success",
           count(*) FILTER (length(ip_address) > 45) AS "length:ip_address",
           count(*) FILTER (length(email) > 255) AS "length:email",
           count(*) FILTER (log_id IS NULL OR same_id > 1) AS "primary_key:log_id",
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS "foreign_key:user_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY log_id) AS same_id FROM login_feed)
), lines AS (
    FROM (UNPIVOT imports ON COLUMNS(':') INTO NAME line VALUE violations)
    UNION ALL
    FROM (UNPIVOT feed ON COLUMNS(':') INTO NAME line VALUE violations)
)
SELECT table_name, split_part(line, ':', 1) AS rule, split_part(line, ':', 2) AS column_name, violations, total_rows
FROM lines
